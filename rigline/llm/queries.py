"""Queries that run the corpus operators on a data directory with production settings."""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rigline.llm.bpe import encode_texts
from rigline.llm.decontamination import find_contamination
from rigline.llm.divergence import compute_source_divergence
from rigline.llm.exact_dedup import find_exact_duplicates
from rigline.llm.html_extraction import extract_main_text
from rigline.llm.jaccard_join import find_similar_components
from rigline.llm.language_id import fit_language_model, identify_languages
from rigline.llm.licences import scan_licences
from rigline.llm.mixing import MixConfig, build_mix_report
from rigline.llm.quality_classifier import fit_quality_model, score_quality
from rigline.llm.quality_rules import assess_quality
from rigline.llm.shingles import SimilarityConfig
from rigline.llm.substring_dedup import remove_duplicate_spans
from rigline.llm.vocabulary import Vocabulary
from rigline.llm.whitening import QuantizationGrid, fit_whitening, whiten

TOKENIZER_FILE = "word_bpe_49k.json"
MIN_GOOD_SCORE = 0.7
NEAR_DUPLICATE_SIMILARITY = SimilarityConfig(shingle_words=3, min_percent=90)
TRAINING_MIX = MixConfig(weights=(5, 2, 1), budget=1.5, max_epochs=2)
EMBEDDING_GRID = QuantizationGrid(scale=1024, shift=100_000)


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _in_fold(fold: int, n_folds: int) -> Column:
    """Check whether ``doc_id`` hashes to the given fold. A null ID belongs to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(read_table(spark, data_dir))


def round_trip_tokens(
    docs: DataFrame, tokenizer_dir: str | None = None, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Encode and decode each text, returning the token count, digests of both outputs and the IDs.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    resolved_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    vocabulary = Vocabulary.load(os.path.join(resolved_dir, TOKENIZER_FILE))
    return encode_texts(docs, vocabulary, keep, packed=True, decode_again=True).select(
        *keep,
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def bpe_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    return round_trip_tokens(read_table(spark, data_dir)).drop("token_ids")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans seen in earlier documents; return word counts and a digest of the remainder."""
    deduplicated_df = remove_duplicate_spans(read_table(spark, data_dir), min_words=50)
    digest = F.sha2("kept_text", 256).alias("kept_sha256")
    return deduplicated_df.select("doc_id", "n_words", "n_removed", digest)


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a quality model trained with a quarter of the labels held out."""
    docs = read_table(spark, data_dir)
    is_held_out = _in_fold(2, 4)
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (F.col("score") >= MIN_GOOD_SCORE).cast("int").alias("predicted")
    scored_df = score_quality(docs, model)
    return scored_df.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its near-duplicate cluster."""
    return find_similar_components(
        read_table(spark, data_dir), NEAR_DUPLICATE_SIMILARITY
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document."""
    return scan_licences(read_table(spark, data_dir))


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each HTML page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language spans, holding out a fifth from training."""
    docs = read_table(spark, data_dir)
    is_held_out = _in_fold(0, 5)
    predictions_df = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "spans"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the training mix."""
    return build_mix_report(read_table(spark, data_dir), TRAINING_MIX)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the quality rules."""
    return assess_quality(read_table(spark, data_dir))


def divergence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's divergence from same-language sources and top 200 distinctive terms."""
    return compute_source_divergence(
        read_table(spark, data_dir), min_documents=3, top_terms=200
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with benchmark items, in runs of ten or more words."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(
        read_table(spark, data_dir), benchmark, window_words=10
    ).select(
        *("doc_id", "n_words", "n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def embedding_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's whitened coordinate on each of the top eight principal components.

    ``deviation`` grows quadratically with the row count. It is null when it overflows 64 bits, in
    which case ``exact_deviation`` still holds the value.
    """
    embeddings = read_table(spark, data_dir, "embeddings")
    model = fit_whitening(embeddings, components=8, grid=EMBEDDING_GRID)
    exploded_components = F.posexplode("whitened").alias("place", "whitened")
    coordinates = whiten(embeddings, model).select(
        "vec_id", "deviation", exploded_components
    )
    explained_variance_ratios = F.lit(model.explained.tolist()).cast("array<double>")
    return coordinates.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.centre.n).cast("bigint").alias("n"),
        F.col("deviation").try_cast("bigint").alias("deviation"),
        "whitened",
        explained_variance_ratios[F.col("place")].alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
        F.col("deviation").alias("exact_deviation"),
    )
