"""Label the words of texts by language with a linear-chain conditional random field.

A word's score for each language is the sum of learned weights of its character
n-grams (those at its edges are its affixes) and of the word itself (the
lexicon).  Learned transitions link neighbouring words, and forward-backward
gives each word's probabilities, so a text may switch languages.  A document's language
is the one with the largest share of its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from squall.llm.rolling import gram_hashes, joined, pieces
from squall.sources.tables import read_table

UNDETERMINED = "und"
SAMPLE_PER_LANGUAGE = 120
SAMPLE_CHARS = 20_000
FEATURE_BITS = 18
GRAMS = (2, 3, 4)
CHAIN = 40
ROUNDS = 30
BATCH_BYTES = 6 << 20
STRETCH = 10
GRID = 1 << 12


@dataclass
class Field:
    """Learned weights: per feature and language, and per pair of neighbouring languages."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words in lower case without marks or digits, each text word's place among them, and the first word of each text.

    Words without a letter become the empty string.
    """
    lists = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False), dtype=np.int64)])
    coded = lists.flatten().dictionary_encode()
    # Marks stay with their letters; without one, as in emoji, they are no word.
    lettered = pc.replace_substring_regex(pc.replace_substring_regex(coded.dictionary, r"[^\p{L}\p{M}]+", ""), r"^\p{M}+$", "")
    plain = pc.utf8_lower(lettered).dictionary_encode()
    places = plain.indices.to_numpy(zero_copy_only=False)[coded.indices.to_numpy(zero_copy_only=False)] if len(coded) else np.zeros(0, np.int64)
    return plain.dictionary, places, bounds


def features(words: pa.Array) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """For n-grams of each size and the whole words: feature numbers, and the first one of each word."""
    mark = lambda text: pa.scalar(text, pa.large_string())
    marked = pc.binary_join_element_wise(mark("^"), words.cast(pa.large_string()), mark("$"), mark(""))
    data, offsets = joined(marked)
    numbers, firsts = [], []
    cut = np.uint64(64 - FEATURE_BITS)
    for n in GRAMS:
        grams = gram_hashes(data, n)
        word = np.repeat(np.arange(len(words)), np.diff(offsets))[: len(grams)]
        inside = np.arange(len(grams)) + n <= offsets[1:][word]
        numbers.append((grams[inside] >> cut).astype(np.int64))
        firsts.append(np.searchsorted(word[inside], np.arange(len(words) + 1)))
    # The lexicon: a hash of the word from its chained 4-grams.
    whole = np.zeros(len(words), np.uint64)
    grams = gram_hashes(data, 2)
    place = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    values = grams * (2 * place[: len(grams)].astype(np.uint64) + np.uint64(1))
    if len(words):
        sums = np.concatenate([[np.uint64(0)], np.cumsum(values, dtype=np.uint64)])
        whole = (sums[offsets[1:] - 1] - sums[offsets[:-1]]) * np.uint64(0x9E3779B97F4A7C15)
    numbers.append((whole >> cut).astype(np.int64))
    firsts.append(np.arange(len(words) + 1))
    return numbers, firsts


def word_scores(words: pa.Array, weights: np.ndarray, made: tuple | None = None) -> np.ndarray:
    """Each word's score per language, from its features; zero for the empty word."""
    out = np.zeros((len(words), weights.shape[1]))
    for numbers, first in zip(*(made or features(words))):
        held = np.flatnonzero(np.diff(first))
        if len(held):
            out[held] += np.add.reduceat(weights[numbers], first[held], axis=0)
    if len(words):
        out[pc.equal(words, "").to_numpy(zero_copy_only=False)] = 0
    return out


def forward_backward(scores: np.ndarray, bounds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Each word's probabilities, for chains that start at ``bounds``; all chains take a step at once."""
    local = np.exp(scores - scores.max(1, keepdims=True))
    link = np.exp(transitions)
    size = np.diff(bounds)
    order = np.argsort(-size, kind="stable")
    start, size = bounds[:-1][order], size[order]
    ahead, behind = local.copy(), np.ones_like(local)
    longest = int(size[0]) if len(size) else 0
    active = np.searchsorted(-size, -np.arange(longest), "left")  # chains longer than each step
    for step in range(longest):
        at = start[: active[step]] + step
        value = ahead[at]
        if step:
            value = value * (ahead[at - 1] @ link)
        ahead[at] = value / value.sum(1, keepdims=True)
    for step in range(longest - 2, -1, -1):
        at = start[: active[step + 1]] + step
        value = (behind[at + 1] * local[at + 1]) @ link.T
        behind[at] = value / value.sum(1, keepdims=True)
    both = ahead * behind
    return both / both.sum(1, keepdims=True)


def train(texts: list[str], labels: list[str], seed: int = 7) -> Field:
    """Fit the weights to labelled texts by gradient steps on the chains' likelihood.

    The texts are cut into runs of 5 to 30 words and shuffled, so that chains
    switch languages and the transitions learn how rarely.
    """
    languages = sorted(set(labels))
    words, places, bounds = split_words(pa.array(texts, pa.string()))
    random = np.random.default_rng(seed)
    runs = []
    for text, label in enumerate(labels):
        cuts = np.arange(bounds[text], bounds[text + 1])
        ends = np.cumsum(random.integers(5, 31, len(cuts) // 5 + 1))
        runs += [(part, languages.index(label)) for part in np.split(cuts, ends[ends < len(cuts)]) if len(part)]
    order = random.permutation(len(runs))
    sequence = places[np.concatenate([runs[i][0] for i in order])] if runs else np.zeros(0, np.int64)
    truth = np.repeat([runs[i][1] for i in order], [len(runs[i][0]) for i in order]).astype(np.int64)
    chains = np.append(np.arange(0, len(sequence), CHAIN), len(sequence))
    numbers, firsts = features(words)
    count = len(languages)
    out = Field(languages, np.zeros((1 << FEATURE_BITS, count)), np.zeros((count, count)))
    if count < 2:
        return out
    spread, linked = np.full_like(out.weights, 1e-8), np.full_like(out.transitions, 1e-8)
    lettered = ~pc.equal(words, "").to_numpy(zero_copy_only=False)
    within = np.setdiff1d(np.arange(1, len(sequence)), chains)
    owners = [np.repeat(np.arange(len(words)), np.diff(first)) for first in firsts]
    for _ in range(ROUNDS):
        scores = word_scores(words, out.weights, (numbers, firsts))[sequence]
        shares = forward_backward(scores, chains, out.transitions)
        slope = -shares
        slope[np.arange(len(truth)), truth] += 1
        per_word = np.stack([np.bincount(sequence, slope[:, i], len(words)) for i in range(count)], 1) * lettered[:, None]
        step = np.zeros_like(out.weights)
        for number, owner in zip(numbers, owners):
            for i in range(count):
                step[:, i] += np.bincount(number, per_word[owner, i], len(step))
        step -= 0.01 * out.weights
        spread += step**2
        out.weights += 0.3 * step / np.sqrt(spread)
        # Expected pairs of neighbours, from the same probabilities as the words.
        pairs = (shares[within - 1][:, :, None] * np.exp(out.transitions)[None] * shares[within][:, None, :])
        pairs /= pairs.sum((1, 2), keepdims=True)
        seen = np.zeros((count, count))
        np.add.at(seen, (truth[within - 1], truth[within]), 1)
        step = seen - pairs.sum(0)
        linked += step**2
        out.transitions += 0.3 * step / np.sqrt(linked)
    return out


@dataclass
class Runs:
    """Runs of neighbouring words in one language: text, first and last word, language, and the summed probabilities of their words.

    Words without a letter start and end no run and add nothing to it.
    """

    text: np.ndarray
    first: np.ndarray
    last: np.ndarray
    language: np.ndarray
    shares: np.ndarray


def label_texts(texts: pa.Array, model: Field) -> Runs:
    """The runs of all texts, in order; words count from 0 in each text."""
    words, places, bounds = split_words(texts)
    shares = forward_backward(word_scores(words, model.weights)[places], bounds, model.transitions)
    lettered = ~pc.equal(words, "").to_numpy(zero_copy_only=False) if len(words) else np.zeros(0, bool)
    held = np.flatnonzero(lettered[places])
    shares, text = shares[held], np.searchsorted(bounds, held, "right") - 1
    best = shares.argmax(1)
    new = np.ones(len(held), bool)
    new[1:] = (text[1:] != text[:-1]) | (best[1:] != best[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(held))[: len(first)] - 1
    place = held - bounds[text]
    return Runs(text[first], place[first], place[last], best[first], np.add.reduceat(shares, first) if len(first) else shares)


def sample(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, chars: int = SAMPLE_CHARS) -> tuple[list[str], list[str]]:
    """Texts and labels to learn from: of each ``lang`` at most ``per_language`` rows, in the order of their id's hash.

    Only rows of at most ``chars`` characters are drawn, so that the sample's size is bounded.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (labelled.where(F.length("text") <= chars).select("doc_id", "lang")
              .withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= per_language))
    rows = (labelled.where(F.length("text") <= chars)
            .join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id", "left_semi").select("doc_id", "lang", "text").toArrow())
    rows = rows.sort_by([("lang", "ascending"), ("doc_id", "ascending"), ("text", "ascending")])
    return rows["text"].to_pylist(), rows["lang"].to_pylist()


def label_runs(docs: DataFrame, model: Field, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's id and ``runs``, its stretches of words in one language, in order.

    Words are what stands between white space, counted from 0; ``end`` is exclusive.  ``shares``
    sums the probabilities of the run's words for each of the model's languages.  Texts without a letter have no runs,
    nor has any text if the model knows no language.
    """
    runs_type = "array<struct<lang:string,start:long,end:long,shares:array<double>>>"
    if not model.languages:
        return docs.select(id_col, F.array().cast(runs_type).alias("runs"))
    languages = pa.array(model.languages, pa.string())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", BATCH_BYTES):
            found = label_texts(batch.column("text"), model)
            shares = pa.ListArray.from_arrays(
                pa.array(np.arange(len(found.text) + 1) * len(languages), pa.int32()), pa.array(found.shares.ravel(), pa.float64()))
            runs = pa.StructArray.from_arrays(
                [languages.take(pa.array(found.language)), pa.array(found.first), pa.array(found.last + 1), shares],
                ["lang", "start", "end", "shares"])
            firsts = pa.array(np.searchsorted(found.text, np.arange(batch.num_rows + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.ListArray.from_arrays(firsts, runs)], ["id", "runs"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(run, f"id {kind}, runs {runs_type}")
            .withColumnRenamed("id", id_col))


def predict(docs: DataFrame, model: Field, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's language and the share of its words in it, from its runs; ``und`` and 0 without a letter, a text or labels to learn from."""
    if not model.languages:
        return docs.select(id_col, F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    none = F.array_repeat(F.lit(0.0), len(model.languages))
    add = lambda sums, run: F.zip_with(sums, run["shares"], lambda a, b: a + b)
    found = label_runs(docs, model, id_col, text_col).withColumn("sums", F.aggregate("runs", none, add))
    best, total = F.array_max("sums"), F.aggregate("sums", F.lit(0.0), lambda a, b: a + b)
    language = F.array(*[F.lit(x) for x in model.languages])[(F.array_position("sums", best) - 1).cast("int")]
    some = F.size("runs") > 0
    return found.select(id_col, F.when(some, language).otherwise(UNDETERMINED).alias("lang_pred"),
                        F.when(some, F.least(best / total, F.lit(1.0))).otherwise(0.0).alias("score"))


def held_out(id_col: str = "doc_id"):
    """Whether a row is kept from training: a fifth of the ids, by their checksum."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def learn(docs: DataFrame) -> Field:
    """A model from the rows of ``docs`` (doc_id, text, lang) that are not held out."""
    return train(*sample(docs.where(~held_out())))


def evidence(texts: pa.Array, model: Field) -> tuple[np.ndarray, np.ndarray]:
    """How far the words of each text score above the average language, and how many words it has; minus infinity without one.

    Each stretch of ``STRETCH`` words counts for the language that it fits best, so a text
    may switch languages.  Words of an unknown language speak for many, a few each, and add up to little.
    """
    scores, count = lettered_scores(texts, model)
    text = np.repeat(np.arange(len(count)), count)
    total = np.zeros(len(texts))
    if len(scores) and len(model.languages) > 1:
        nth = np.arange(len(scores)) - (np.cumsum(count) - count)[text]
        first = np.flatnonzero(nth % STRETCH == 0)
        sums = np.add.reduceat(scores, first)
        total = np.bincount(text[first], sums.max(1) - sums.mean(1), len(texts))
    return np.where(count > 0, total / np.maximum(count, 1), -np.inf), count


def lettered_scores(texts: pa.Array, model: Field) -> tuple[np.ndarray, np.ndarray]:
    """The scores of all words with a letter, and how many of them each text has."""
    words, places, bounds = split_words(texts)
    lettered = ~pc.equal(words, "").to_numpy(zero_copy_only=False) if len(words) else np.zeros(0, bool)
    held = np.flatnonzero(lettered[places])
    count = np.bincount(np.searchsorted(bounds, held, "right") - 1, minlength=len(texts))
    return word_scores(words, model.weights)[places[held]], count


def evidence_counts(docs: DataFrame, model: Field) -> np.ndarray:
    """How often each evidence occurs in the held-out texts of ``docs``: rows of a number of words, the evidence in steps of 1/``GRID``, and a count.

    All of these texts count, whole and in pieces: as ``STRETCH`` words if they have that many, and cut into each smaller number of words.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", BATCH_BYTES):
            texts = batch.column("text")
            found, count = evidence(texts, model)
            scores = lettered_scores(texts, model)[0]
            sums = np.concatenate([np.zeros((1, scores.shape[1])), np.cumsum(scores, 0)])
            nth = np.arange(len(scores)) - np.repeat(np.cumsum(count) - count, count)
            left = np.repeat(count, count) - nth
            for size in range(1, STRETCH + 1):
                values = found[count >= STRETCH]
                if size < STRETCH:
                    first = np.flatnonzero((nth % size == 0) & (left >= size))
                    piece = sums[first + size] - sums[first]
                    values = (piece.max(1) - piece.mean(1)) / size
                steps, times = np.unique(np.floor(values * GRID).astype(np.int64), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(steps), size)), pa.array(steps), pa.array(times)], ["size", "step", "times"])

    texts = docs.where(held_out() & F.col("lang").isNotNull() & F.col("text").isNotNull()).select("text")
    counts = (texts.mapInArrow(run, "size long, step long, times long").groupBy("size", "step").agg(F.sum("times").alias("times"))
              .orderBy("size", "step").toArrow())
    return np.stack([c.to_numpy() for c in counts.columns], 1)


def least_evidence(docs: DataFrame, model: Field) -> np.ndarray:
    """The evidence that a text in a learned language has, by its number of words; the last entry holds for ``STRETCH`` words and more.

    Long texts need a quarter of what 99 of 100 held-out texts reach.  Short ones need no more than
    that, and at most half of what 999 of 1,000 pieces of that length reach, since few words tell less.  Without held-out texts nothing is asked.
    """
    out = np.zeros(STRETCH + 1)
    if len(model.languages) < 2:
        return out
    counts = evidence_counts(docs, model)

    def reached(size: int, share: float) -> float:
        _, steps, times = counts[counts[:, 0] == size].T
        return steps[np.searchsorted(np.cumsum(times), share * times.sum(), "right")] / GRID

    if not (counts[:, 0] == STRETCH).any():
        return out
    out[:] = reached(STRETCH, 0.01) / 4
    for size in range(1, STRETCH):
        out[size] = min(out[size], reached(size, 0.001) / 2)
    return out


def in_no_language(docs: DataFrame, model: Field, least: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ids of the rows whose text has no letter or less evidence than ``least`` asks of its length."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", BATCH_BYTES):
            found, count = evidence(batch.column("text"), model)
            yield batch.select(["id"]).filter(pa.array(found < least[np.minimum(count, len(least) - 1)]))

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}").withColumnRenamed("id", id_col)


def identify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of all documents, by a model learned from four fifths of them."""
    docs = read_table(spark, data_dir, "documents")
    return predict(docs, learn(docs)).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
