"""Find credentials in every version of every text, scanning each distinct text once per rule version.

A text is a blob named by its SHA-256.  The ledger holds, for each blob
scanned so far, the rule versions applied and their findings.  A run scans only the
pairs of blob and rule version that the ledger lacks, appends them, and joins
the findings of all blobs back to the rows that hold them.  Everything runs
as Spark expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from squall.llm.store import written
from squall.session import fresh_dir
from squall.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose group ``group`` has at least ``least`` characters."""

    kind: str
    version: int
    pattern: str
    group: int
    least: int

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


BASE_RULES = (
    Rule("assign", 1, r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", 1, r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", 1, r"[0-9a-f]{32,}", 0, 32),
)

# Repeated groups are possessive: others recurse for each repetition and overflow the stack on long near-matches.
_KEY_NAME = r"[A-Z0-9\x20]{0,40}PRIVATE\x20KEY(?:\x20BLOCK)?-----"
_SERVICE_TOKENS = (
    r"gh[opsur]_[A-Za-z0-9]{36,}", r"github_pat_[A-Za-z0-9_]{22,}", r"gl[a-z]{2,5}-[A-Za-z0-9_-]{20,}",
    r"xox[a-z]-[A-Za-z0-9-]{10,}", r"xapp-[A-Za-z0-9-]{10,}", r"[rs]k_(?:live|test)_[A-Za-z0-9]{16,}", r"whsec_[A-Za-z0-9+/=]{24,}",
    r"sk-(?:[a-z0-9]{2,12}-){0,6}+[A-Za-z0-9_]{20,}[A-Za-z0-9_-]*", r"AIza[A-Za-z0-9_-]{35,}", r"ya29\.[A-Za-z0-9_-]{20,}", r"ASIA[A-Z0-9]{16,}",
    r"npm_[A-Za-z0-9]{36,}", r"pypi-[A-Za-z0-9_-]{50,}", r"hf_[A-Za-z0-9]{30,}", r"SG\.[A-Za-z0-9_-]{16,}\.[A-Za-z0-9_-]{16,}",
    r"do[opr]_v1_[0-9a-f]{64}", r"shp(?:at|ca|pa|ss)_[0-9A-Fa-f]{32}",
)

# A key block whose end is cut off goes as far as its lines of base64 do.
RULES = BASE_RULES + (
    Rule("private_key", 1, rf"-----BEGIN\x20{_KEY_NAME}(?:(?:(?!-----)[\s\S])*+-----END\x20{_KEY_NAME}|(?:(?:\s|\\[nr])*+[A-Za-z0-9+/=]{{16,}}+)*+)", 0, 100),
    Rule("service_token", 2, rf"(?<![A-Za-z0-9_])(?:{'|'.join(_SERVICE_TOKENS)})", 0, 1),
    Rule("web_token", 1, r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{16,}", 0, 1),
    Rule("url_password", 1, r"""(?<=://)[^\s/?#:@"'<>]*+:[^\s/?#"'<>]+(?=@)""", 0, 2),
)

LEDGER_SCHEMA = "blob binary, rules array<string>, hits array<struct<rule:string,start:long,end:long>>"


def blob_of(text: Column) -> Column:
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256))


def scan(texts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Findings per blob of ``texts`` (blob, text, done): rows (blob, rule, start, end) in characters.

    ``done`` lists the keys of rules that a blob has seen already.  Splitting a text
    at a pattern gives the lengths between matches, and their running sum gives
    the places.
    """
    found = []
    for rule in rules:
        pattern, text = F.lit(rule.pattern), F.col("text")
        due = ~F.array_contains("done", rule.key) & text.rlike(rule.pattern)
        size = lambda x: F.length(x)
        found.append(F.when(due, F.struct(
            F.lit(rule.key).alias("rule"), F.lit(rule.least).alias("least"),
            F.transform(F.split(text, rule.pattern, -1), size).alias("gaps"),
            F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), size).alias("whole"),
            F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), size).alias("part"),
        )))
    matched = texts.select("blob", F.explode(F.array_compact(F.array(*found))).alias("m")).select("blob", "m.*")
    each = matched.select("blob", "rule", "least", F.posexplode(F.arrays_zip("gaps", "whole", "part")).alias("nth", "m"))
    upto = Window.partitionBy("blob", "rule").orderBy("nth")
    end = F.sum(F.col("m.gaps").cast("long") + F.coalesce("m.whole", F.lit(0))).over(upto)
    return (each.withColumn("end", end).where(F.col("m.part") >= F.col("least"))
            .select("blob", "rule", (F.col("end") - F.col("m.whole")).alias("start"), "end"))


def update_ledger(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan what the ledger folder lacks and return every version with its findings.

    ``versions`` has the columns ``path`` (any type) and ``text``; null reads as empty.
    The result has one row per input row: ``path``, ``blob`` and ``hits`` of the
    current rules, in order of start, then of the rules.  The table in
    ``ledger`` only grows; a run that stops before its rows are committed leaves it as it was.
    """
    spark = versions.sparkSession
    paths = written(versions.select("path", blob_of(F.col("text")).alias("blob")), "blobs")
    known = read_ledger(spark, ledger)
    done = known.select("blob", F.explode("rules").alias("rule")).groupBy("blob").agg(F.collect_set("rule").alias("done"))
    keys = F.array(*[F.lit(r.key) for r in rules])
    due = (paths.groupBy("blob").agg(F.min("path").alias("path"))
           .join(done, "blob", "left")
           .select("blob", "path", F.coalesce("done", F.array().cast("array<string>")).alias("done"))
           .where(F.size(F.array_except(keys, "done")) > 0))
    source = versions.select(F.col("path").alias("at"), F.coalesce("text", F.lit("")).alias("text"))
    # The smallest path of a blob stands for it.  Paths may repeat with other texts, so the blob is compared too.
    texts = (source.join(due.hint("shuffle_hash"), F.col("at").eqNullSafe(F.col("path")))
             .where(blob_of(F.col("text")) == F.col("blob")).select("blob", "text", "done"))
    hits = (scan(texts, rules).distinct().groupBy("blob")
            .agg(F.sort_array(F.collect_list(F.struct("rule", "start", "end"))).alias("hits")))
    no_hits = F.array().cast("array<struct<rule:string,start:long,end:long>>")
    (due.join(hits, "blob", "left")
     .select("blob", F.array_except(keys, "done").alias("rules"), F.coalesce("hits", no_hits).alias("hits"))
     .write.mode("append").parquet(ledger))

    current = findings(spark, ledger, rules)
    return paths.join(current, "blob", "left").select(
        "path", "blob", F.coalesce("hits", F.array().cast(current.schema["hits"].dataType)).alias("hits"))


def findings(spark: SparkSession, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The blobs in the ledger that the rules found something in: blob, hits in order of start, then of the rules."""
    order = F.create_map(*[x for i, r in enumerate(rules) for x in (F.lit(r.key), F.lit(i))])
    return (read_ledger(spark, ledger).select("blob", F.explode("hits").alias("h"))
            .where(F.col("h.rule").isin([r.key for r in rules])).distinct().groupBy("blob")
            .agg(F.sort_array(F.collect_list(F.struct(
                F.col("h.start").alias("start"), order[F.col("h.rule")].alias("nth"),
                F.substring_index("h.rule", "@", 1).alias("kind"), F.col("h.end").alias("end")))).alias("hits")))


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """The ledger's rows; none where the folder does not exist yet."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(ledger)
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger)


def find_secrets(docs: DataFrame, ledger: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts and places of the secrets in each row's text, in characters from 0, ends exclusive.

    ``spans`` lists the findings of all rules; the counts and ``base_sha256``, the digest of
    the base rules' spans, don't change when other rules are added.  Rows whose text is null or holds no secret get zero counts and empty lists.
    """
    found = update_ledger(docs.select(F.col(id_col).alias("path"), F.col(text_col).alias("text")), ledger)
    count = lambda kind: F.size(F.filter("hits", lambda h: h["kind"] == kind)).cast("long").alias(f"n_{kind}")
    spans = lambda hits: F.array_join(F.transform(hits, lambda h: F.concat_ws(":", h["kind"], h["start"], h["end"])), ",")
    base = F.filter("hits", lambda h: h["kind"].isin([r.kind for r in BASE_RULES]))
    return found.select(F.col("path").alias("doc_id"), *[count(r.kind) for r in BASE_RULES],
                        F.sha2(spans(base).cast("binary"), 256).alias("base_sha256"), spans("hits").alias("spans"))


def mask(docs: DataFrame, ledger: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with each secret in the texts replaced by its kind in square brackets; all rows and columns stay.

    Findings that overlap give one mark, that of the first.
    """
    update_ledger(docs.select(F.col(id_col).alias("path"), F.col(text_col).alias("text")), ledger)
    found = findings(docs.sparkSession, ledger).select(F.col("blob").alias("found"), "hits")
    rows = docs.select(F.struct("*").alias("row"), blob_of(F.col(text_col)).alias("blob"))
    text = F.col("row")[text_col]
    between = lambda a, b: text.substr((a + 1).cast("int"), (b - a).cast("int"))

    def step(done: Column, hit: Column) -> Column:
        new = F.when(hit["start"] >= done["at"], F.concat(between(done["at"], hit["start"]), F.lit("["), hit["kind"], F.lit("]")))
        return F.struct(F.concat(done["text"], F.coalesce(new, F.lit(""))).alias("text"), F.greatest(done["at"], hit["end"]).alias("at"))

    start = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("at"))
    masked = F.aggregate("hits", start, step, lambda done: F.concat(done["text"], between(done["at"], F.length(text))))
    return (rows.join(found, F.col("blob") == F.col("found"), "left")
            .select(F.col("row").withField(text_col, F.when(F.col("hits").isNull(), text).otherwise(masked)).alias("row"))
            .select("row.*"))


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets in all documents, under a new ledger."""
    return find_secrets(read_table(spark, data_dir, "documents"), fresh_dir(spark, "secret-ledger"))
