"""Rows that repeat a doc_id, and tables that were mixed before."""

import random

from crawlmap.llm.mixing import mixed_documents
from crawlmap.llm.repeated_passages import remove_repeated


def test_another_text_of_an_id_keeps_its_passages(spark):
    """Made-up texts: A twice, once under the id of the unrelated text B; and B's row repeated as it is."""
    rng = random.Random(6)
    a, b = ("".join(rng.choice("abcdefgh ") for _ in range(300)) for _ in range(2))
    for rows in ([(0, a), (1, a), (1, b)], [(0, a), (1, b), (1, b), (1, a)]):
        found = remove_repeated(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
        kept = sorted((r.doc_id, bytes(r.kept).decode()) for r in found)
        assert kept == sorted((doc_id, "" if (doc_id, text) == (1, a) else text) for doc_id, text in rows)


def test_a_mix_can_be_mixed_again(spark, tmp_path):
    docs = spark.createDataFrame([(i, "some words here", f"s{i % 2}") for i in range(30)], "doc_id bigint, text string, source string")
    again = mixed_documents(mixed_documents(docs))
    assert again.columns == ["doc_id", "text", "source", "mix_epoch", "mix_words"]
    again.write.parquet(str(tmp_path / "mix"))
