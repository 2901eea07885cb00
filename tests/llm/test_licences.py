"""Licence notices against a plain version of the diagonal vote, and templates given as a table."""

import random
import re

from squall.llm import licences


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _labels(text, templates):
    """Labels of all templates of which enough words lie on neighbouring diagonals, pair by pair."""
    words, found = _words(text), set()
    for label, template in templates:
        listed, hits = _words(template), {}
        for at in range(len(listed) - licences.K + 1):
            for place in range(len(words) - licences.K + 1):
                if words[place : place + licences.K] == listed[at : at + licences.K]:
                    hits.setdefault(place - at, set()).update(range(at, at + licences.K))
        covered, before = set(), None
        for diagonal in sorted(hits):
            covered = hits[diagonal] | (covered if before is not None and diagonal - before <= licences.GAP else set())
            before = diagonal
            if len(covered) >= licences.LEAST_COVERED * len(listed):
                found.add(label)
    return found


def _found(docs, templates=None):
    out = {}
    for r in licences.find_notices(docs, templates).collect():
        out.setdefault(r["doc_id"], set()).add(r["label"])
    return out


def test_notices_match_a_plain_vote(spark):
    draw = random.Random(2)
    texts = [None, "", "GNU Lesser General Public License", "the GNU General Public License"]
    for _, template in licences.TEMPLATES:
        for share in (0, 0.05, 0.15):
            kept = [w for word in template.split() for w in ([] if draw.random() < share else [word, "so"] if draw.random() < share else [word])]
            texts.append(" ".join(["é word", *kept, "and more"]))
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    wanted = {i: labels for i, text in enumerate(texts) if (labels := _labels(text, licences.TEMPLATES))}
    assert _found(docs) == wanted and wanted[2] == {"lgpl"} and 3 not in wanted
    assert _found(docs, spark.createDataFrame(licences.TEMPLATES, "label string, text string")) == wanted


def test_own_templates_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "use of this feed is free for members"), (2, "other")], "doc_id long, text string")
    own = spark.createDataFrame([("feed", "This feed is free for members"), ("short", "other"), (None, "use of this feed"), ("none", None)],
                                "label string, text string")
    assert _found(docs, own) == {1: {"feed"}}
    assert _found(docs, own.limit(0)) == {} and licences.label_licences(docs.limit(0)).count() == 0
