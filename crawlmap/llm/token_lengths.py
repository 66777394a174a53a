"""Exact token-length histogram of a corpus, with totals for every context limit.

Texts are encoded whole with a public byte-level BPE vocabulary; only their lengths are kept
and counted.  Suffix sums over the counted lengths then answer, for any context limit, how many
documents reach it, how many tokens remain when longer documents are cut, and quantiles,
without reading the texts again.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlmap.llm.storage import read_corpus, staged
from crawlmap.session import ship_library

RANK_FILE = "byte_bpe_50k.tiktoken"
#: How the vocabulary splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Lengths are summed in blocks of this many, so no task orders all lengths.
BLOCK = 1024


#: White space too long for the splitting pattern's look-ahead; it is merged on its own, as the pattern would split it.
LONG_GAP = re.compile("[\\x09-\\x0d\\x20\\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]{5000,}")


def token_count(encoding, text: str) -> int:
    """Tokens of a whole text."""
    count = at = 0
    for gap in LONG_GAP.finditer(text) if len(text) >= 5000 else ():
        end = gap.end() - (gap.end() < len(text))  # the last white space may belong to the next word
        count += len(encoding.encode_ordinary(text[at:gap.start()])) + len(encoding._encode_single_piece(text[gap.start():end]))
        at = end
    return count + len(encoding.encode_ordinary(text[at:]))


def _length_batches(batches: Iterator[pa.RecordBatch], ranks: bytes) -> Iterator[pa.RecordBatch]:
    import tiktoken

    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})
    for batch in batches:
        lengths = [token_count(encoding, text.as_py() or "") for text in batch.column(0)]
        yield pa.RecordBatch.from_arrays([pa.array(lengths, pa.int64())], ["n_tokens"])


def length_histogram(docs: DataFrame, rank_file: str) -> DataFrame:
    """(n_tokens, n_docs) over docs(text); null and empty texts have 0 tokens.

    The driver reads ``rank_file`` and sends it along, so executors need no copy of it.
    """
    ship_library()
    with open(rank_file, "rb") as file:
        ranks = file.read()
    lengths = docs.select("text").mapInArrow(lambda batches: _length_batches(batches, ranks), "n_tokens bigint")
    return lengths.groupBy("n_tokens").agg(F.count("*").alias("n_docs"))


def context_totals(histogram: DataFrame) -> DataFrame:
    """Totals for each length in ``histogram`` taken as a context limit.

    docs_at_least and tokens_at_least count documents of that length or more; truncated_total is
    the corpus's tokens when every document is cut at that length; quantile is the share of
    documents not longer than it.  Between two lengths a limit L cuts only the documents of the
    next greater length on, so its total is truncated_total of that length less
    (length - L) * docs_at_least.
    """
    known = staged(histogram.withColumn("block", F.floor(F.col("n_tokens") / BLOCK)), "lengths")
    tokens = F.col("n_tokens") * F.col("n_docs")
    blocks = known.groupBy("block").agg(F.sum("n_docs").alias("docs"), F.sum(tokens).alias("tokens"))
    after, everything = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    later = blocks.select("block", *(F.coalesce(F.sum(c).over(after), F.lit(0)).alias(f"later_{c}") for c in ("docs", "tokens")),
                          *(F.sum(c).over(everything).alias(f"all_{c}") for c in ("docs", "tokens")))
    inside = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, 0)
    docs_at_least = F.sum("n_docs").over(inside) + F.col("later_docs")
    tokens_at_least = F.sum(tokens).over(inside) + F.col("later_tokens")
    return known.join(later, "block").select(
        "n_tokens", "n_docs", docs_at_least.alias("docs_at_least"), tokens_at_least.alias("tokens_at_least"),
        (F.col("all_tokens") - tokens_at_least + F.col("n_tokens") * docs_at_least).alias("truncated_total"),
        ((F.col("all_docs") - docs_at_least + F.col("n_docs")) / F.col("all_docs")).alias("quantile"))


def document_token_lengths(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token-length histogram of all documents; the vocabulary lies in ``tokenizer_dir`` or $TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return context_totals(length_histogram(read_corpus(spark, tables_dir, "documents"), os.path.join(folder, RANK_FILE)))
