import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.llm.passages import repeated_runs, rightmost_lowest, without_repeats
from tests.llm.rows import documents, edited, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _expected(texts, length):
    """Kept text and removed words by looking up every run of words in all texts."""
    rows = [(float("inf") if i is None else i, WORD.findall(text or "")) for i, text in texts]
    first = {}
    for i, words in rows:
        for at in range(len(words) - length + 1):
            run = tuple(words[at:at + length])
            first[run] = min(i, first.get(run, i))
    out = []
    for (i, words), (doc_id, _) in zip(rows, texts):
        gone = set()
        for at in range(len(words) - length + 1):
            if first[tuple(words[at:at + length])] < i:
                gone.update(range(at, at + length))
        out.append((doc_id, len(words), len(gone), " ".join(w for at, w in enumerate(words) if at not in gone)))
    return sorted(out, key=str)


def _found(docs, length):
    rows = without_repeats(docs, length).collect()
    for row in rows:
        assert sum(p.n_words for p in row.passages) == row.n_removed
        assert all(p.n_words >= length for p in row.passages)
    return sorted([(r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in rows], key=str)


def test_lowest_value_of_each_window():
    values = np.random.default_rng(3).integers(0, 6, 200)
    for width in (1, 2, 5, 31):
        places = [max(range(i, i + width), key=lambda j: (-values[j], j)) for i in range(200 - width + 1)]
        assert rightmost_lowest(values, width).tolist() == places


@pytest.mark.parametrize("length", [3, 50])
def test_passages_agree_with_looking_up_every_run(spark, length):
    shared, notice = prose(1, 180), prose(2, 55)
    texts = [(i, f"{prose(100 + i, 40 + i)} {notice} {prose(200 + i, 30)}") for i in range(30)]
    texts += [(50 + i, edited(shared, i, 3)) for i in range(20)]
    # The end of one text and the beginning of another, later joined; a passage twice in one text; words in a circle.
    texts += [(80, prose(3, 70)), (81, prose(4, 70)), (82, f"{prose(3, 70)} {prose(4, 70)}"), (83, f"{notice}\t{notice}\n {notice}"),
              (84, "la " * 130), (85, "la " * 90), (86, "la le " * 60), (87, prose(1, 49)), (88, prose(1, 50).upper())]
    texts += [(90, None), (91, ""), (92, " \n\t"), (93, "é ß"), (None, shared), (None, notice), (50, notice), (50, notice),
              (95, f"{prose(5, 30000, 10**6)} {notice}")]
    assert _found(documents(spark, texts), length) == _expected(texts, length)


def test_a_notice_in_every_document_gives_no_pairs(spark):
    notice = prose(2, 60)
    docs = documents(spark, [(i, f"{prose(i, 30)} {notice} {prose(1000 + i, 30)}") for i in range(300)])
    runs = repeated_runs(docs)
    # Each document has at most one row per word, however many others hold the notice.
    assert runs.count() <= 300 * 60
    # Where the next word happens to agree with an earlier document, it goes too.
    assert without_repeats(docs).filter("n_removed between 60 and 63").count() == 299


def test_no_documents_and_columns_named_alike(spark):
    clashing = ("doc", "key", "run", "runs", "seed", "reach", "words", "first", "last", "repeated", "passages")
    docs = documents(spark, [(1, prose(1, 60)), (2, prose(1, 60))]).select("*", *[F.lit("x").alias(c) for c in clashing])
    assert {(r.doc_id, r.n_removed) for r in without_repeats(docs).collect()} == {(1, 0), (2, 60)}
    assert without_repeats(docs.limit(0)).count() == 0
