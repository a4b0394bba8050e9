"""Column expressions and row key helpers shared by the corpus operators."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigline.functions.columns import column

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = b" \t\n\v\f\r"
ROW_KEY_TYPE = "STRUCT<doc_id: BIGINT, variant: BIGINT>"


def sanitize_text(name: str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD in a text column."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit(""))


def row_key(*extra_columns: Column | str) -> Column:
    """Build the ``row`` column, a document key that is stable across tasks and retries.

    The key pairs the id with a content hash, which only disambiguates duplicate or null ids.
    """
    # Cast to the type of staged keys. A type mismatch would make joins on the key shuffle twice.
    return (
        F.struct("doc_id", F.xxhash64(sanitize_text(), *extra_columns))
        .cast(ROW_KEY_TYPE)
        .alias("row")
    )


def hash_to_uniform(*keys: Column | str) -> Column:
    """Hash the keys to a deterministic pseudorandom number strictly between 0 and 1."""
    return (F.shiftrightunsigned(F.xxhash64(*keys), 12) + 0.5) / float(1 << 52)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if it is used inside a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def exclude_shadowed_columns(
    keep: Sequence[str], output_columns: Iterable[str]
) -> list[str]:
    """Return the names in ``keep`` that do not collide with an output column, ignoring case."""
    output_names = {name.lower() for name in output_columns}
    return [name for name in keep if name.lower() not in output_names]


def wrap_documents_with_key(docs: DataFrame, key: Column) -> DataFrame:
    """Select ``key`` and nest each row in a ``document`` struct to avoid column name collisions."""
    return docs.select(key, F.struct(*map(column, docs.columns)).alias("document"))


def select_documents(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one row of ``docs``, with all its columns, for each :func:`row_key` in ``keys_df``.

    Deduplicates on id and text, keeping the row whose other columns sort first as a string.
    """
    tiebreaker = F.col("document").dropFields("text").cast("string")
    return (
        wrap_documents_with_key(docs, row_key())
        .join(keys_df.select("row"), "row", "left_semi")
        .groupBy("row")
        .agg(F.min_by("document", tiebreaker).alias("document"))
        .select("document.*")
    )


def explode_copies(df: DataFrame) -> DataFrame:
    """Restore duplicates by repeating each row ``copies`` times, with a 1-based ``copy`` index."""
    return df.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
