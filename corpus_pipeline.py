"""Pipeline that turns raw documents into a tokenised training mix.

Each stage takes a SparkSession, the previous stage's output, and the table directory. All stages
except the last preserve the input columns, regardless of their names, and empty input produces
empty output. No stage truncates text, regardless of its length.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigline.llm.exact_dedup import drop_exact_duplicates
from rigline.llm.jaccard_join import drop_near_duplicates
from rigline.llm.mixing import mix_sources
from rigline.llm.quality_rules import drop_low_quality
from rigline.llm.queries import TRAINING_MIX, round_trip_tokens, read_table
from rigline.sources.scratch import LoopState, scratch_scope


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, as well as outliers per language and source.

    A null language or source forms its own group. Duplicate rows are all kept or all dropped.
    """
    return drop_low_quality(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the smallest id.

    Null and blank texts count as duplicates of each other, as do identical rows.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each cluster of texts linked by 80% five-word shingle overlap.

    Texts without words never match and are kept. Identical rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their targets and shuffle, emitting each row up to twice.

    Repeated rows keep their id, and a null source is ordered last. Texts without words are
    dropped, and duplicate input rows are sampled equally often.
    """
    return mix_sources(docs, TRAINING_MIX)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every row, including duplicates, into packed token ids and decode it again.

    Null text has no tokens. The mix is stored as one file per shard, so a row's file number and row
    index become ``shard`` and ``position``, which define the training order. Both are null for rows
    that were not read from a shard file.
    """
    try:
        file_metadata = docs.metadataColumn("_metadata")
        shard = F.regexp_extract(
            file_metadata["file_name"], r"^part-(\d+)", 1
        ).try_cast("long")
        indexed_df = docs.select("doc_id", "text", shard, file_metadata["row_index"])
    except AnalysisException:
        indexed_df = docs.selectExpr("doc_id", "text", "bigint(NULL)", "bigint(NULL)")
    renamed_df = indexed_df.toDF("doc_id", "text", "shard", "position")
    return round_trip_tokens(renamed_df, keep=["doc_id", "shard", "position"])


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("source_mix", mix_to_weights),
    ("bpe_tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, writing each result as Parquet and reading it back."""
    docs = read_table(spark, sf_dir)
    loop_state = LoopState()
    for _, stage_fn in STAGES:
        with scratch_scope():
            docs = loop_state.replace(stage_fn(spark, docs, sf_dir))
    return docs
