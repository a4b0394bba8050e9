"""Extract the main text of web pages using per-host wrapper induction.

Pages are parsed before any shuffle, and only their visible-text trees are kept. Template content is
detected from host-wide counts, which Spark aggregates by fingerprint. For tree alignment, each host
is hash-partitioned into cohorts of bounded size, and each cohort receives the counts it needs. This
spreads large hosts across the cluster and makes results independent of the input partitioning.
"""

from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigline.llm.arrays import run_offsets
from rigline.llm.batches import (
    Columns,
    to_utf8_bytes,
    map_groups,
    map_chunks,
    map_values,
)
from rigline.llm.columns import sanitize_text
from rigline.llm.dom import serialize_tree, parse_page, deserialize_tree
from rigline.llm.template_evidence import (
    ANY_TEXT,
    Evidence,
    PathFingerprints,
    collect_path_occurrences,
    extract_selector_names,
    fingerprint_story,
)
from rigline.llm.wrappers import extract_main_texts
from rigline.operators.keyed import attach
from rigline.operators.rows import union_by_name
from rigline.sources.scratch import stage, stage_with_cleanup

_HOST_PATTERN = (
    r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]*)"
)


def extract_main_text(pages: DataFrame, cohort_pages: int = 64) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` extracted from ``html``, and ``n_chars``.

    The text contains the page's content blocks in order, one per line, with character references
    decoded and whitespace collapsed. Null or empty HTML yields an empty string. A page with no host,
    or the only page of its host, has no template, so extraction uses only markup and text density.
    Duplicate pages and article revisions do not count as template evidence, and duplicate rows get
    the same text. ``cohort_pages`` is the approximate number of trees aligned together; template
    evidence always comes from the whole host.

    Containers tied on weight are all kept. Pages are never truncated. Other columns are ignored
    regardless of name, and empty input yields an empty result.
    """
    if cohort_pages < 1:
        raise ValueError("cohort_pages must be positive.")
    host = F.nullif(
        F.regexp_extract(F.lower(sanitize_text("url")), _HOST_PATTERN, 1), F.lit("")
    )
    pages_with_host = pages.select(
        "page_id", F.col("url").cast("string"), "html", host.alias("host")
    )
    parsed_schema = "tree BINARY, story BIGINT, names ARRAY<STRING>"
    trees = map_values(
        pages_with_host,
        sanitize_text("html"),
        _parse_pages,
        parsed_schema,
        ["page_id", "url", "host"],
    )
    page_hash = F.xxhash64("page_id", "url", "tree")
    # Give each page without a host a synthetic one. The slash prevents collisions with real hosts.
    host_key = F.coalesce("host", F.concat(F.lit("/"), page_hash.cast("string")))
    trees = stage(trees.withColumns({"page": page_hash, "host": host_key}))

    # Stage the few large hosts so Spark knows the table's size and can broadcast it if it is small.
    large_hosts = stage(
        trees.groupBy("host").count().filter(F.col("count") > cohort_pages)
    )
    unique_names = stage_with_cleanup(
        pages.sparkSession, lambda: _find_page_unique_names(trees)
    )
    cohort = F.xxhash64("host", F.pmod("page", F.ceil(F.col("count") / cohort_pages)))
    trees_with_host_size = attach(trees, large_hosts, ["host"], "left")
    cohorts = attach(trees_with_host_size, unique_names, ["page"], "left").withColumn(
        "cohort", cohort
    )
    counts = stage_with_cleanup(pages.sparkSession, lambda: _host_counts(cohorts))

    # Union the counts with their cohort's pages as extra rows to avoid copying them for each page.
    page_rows = cohorts.select("cohort", "page_id", "url", "host", "lone_names", "tree")
    rows = page_rows.unionByName(counts, allowMissingColumns=True)
    schema = (
        f"page_id {dict(pages_with_host.dtypes)['page_id']}, url STRING, text STRING"
    )
    extracted = map_groups(rows, ["cohort"], _extract_text_batch, schema, "tree")
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def _find_page_unique_names(trees: DataFrame) -> DataFrame:
    """Return each page's selector names that appear in no other story on the same host."""
    page_names = trees.select("host", "page", "story", F.explode("names").alias("name"))
    host_names = page_names.groupBy("host", "name").agg(
        (F.min("story") == F.max("story")).alias("is_lone")
    )
    unique_names = attach(
        page_names, host_names.filter("is_lone"), ["host", "name"], "left_semi"
    )
    return unique_names.groupBy("page").agg(F.collect_set("name").alias("lone_names"))


def _host_counts(cohorts: DataFrame) -> DataFrame:
    """Return host-wide counts for each cohort's paths and texts that occur in multiple stories."""
    pages = cohorts.select("cohort", "story", "host", "lone_names", "tree")
    schema = "cohort BIGINT, story BIGINT, exact BIGINT, loose BIGINT, text BIGINT"
    occurrences = stage(map_chunks(pages, _extract_name_occurrences, schema, "tree"))

    def count_by_path(path_col: str) -> DataFrame:
        path_texts = occurrences.select(
            "cohort", "story", F.col(path_col).alias("path"), "text"
        )
        story_counts = stage(
            path_texts.groupBy("path", "text").agg(
                F.count_distinct("story").alias("stories")
            )
        )
        text_counts = story_counts.groupBy("path").agg(
            F.count_if(F.col("text") != ANY_TEXT).alias("n_texts")
        )
        shared_counts = stage(
            attach(story_counts.filter("stories > 1"), text_counts, ["path"])
        )
        return attach(path_texts.drop("story"), shared_counts, ["path", "text"])

    return union_by_name(
        [count_by_path(path_col) for path_col in PathFingerprints._fields]
    ).distinct()


def _parse_pages(html: pa.Array) -> Columns:
    trees = map(parse_page, html.to_numpy(zero_copy_only=False))
    return list(
        zip(
            *(
                (
                    serialize_tree(tree),
                    fingerprint_story(tree),
                    extract_selector_names(tree),
                )
                for tree in trees
            )
        )
    )


def _extract_name_occurrences(batch: pa.RecordBatch) -> Columns:
    hosts = batch["host"].to_pylist()
    unique_names = batch["lone_names"].to_pylist()
    occurrences = [
        np.array(
            list(
                collect_path_occurrences(deserialize_tree(tree), host, set(names or ()))
            ),
            np.int64,
        )
        for tree, host, names in zip(to_utf8_bytes(batch["tree"]), hosts, unique_names)
    ]
    sizes = [len(page_occurrences) for page_occurrences in occurrences]
    keys = (np.repeat(batch[name].to_numpy(), sizes) for name in ("cohort", "story"))
    return [*keys, *np.concatenate(occurrences).T]


def _extract_text_batch(batch: pa.RecordBatch, cohorts: np.ndarray) -> Columns:
    is_page = batch["tree"].is_valid().to_numpy(zero_copy_only=False)
    pages = batch.filter(is_page)
    counts = batch.filter(~is_page)
    story_counts = defaultdict(Counter)
    text_counts = defaultdict(Counter)
    columns = (
        counts[name].to_numpy().tolist()
        for name in ("path", "text", "stories", "n_texts")
    )
    for cohort, path, text, n_stories, n_texts in zip(cohorts[~is_page], *columns):
        story_counts[cohort][path, text], text_counts[cohort][path] = n_stories, n_texts

    trees = to_utf8_bytes(pages["tree"])
    cohorts = cohorts[is_page]
    texts = []
    for start, end in pairwise(run_offsets(cohorts)):
        cohort = cohorts[start]
        unique_names = set(pages["lone_names"][start:end].flatten().to_pylist())
        evidence = Evidence(
            pages["host"][start].as_py(),
            unique_names,
            story_counts[cohort],
            text_counts[cohort],
        )
        # Sort pages before alignment because row order after a shuffle is nondeterministic.
        distinct_trees = sorted(set(trees[start:end]))
        text_by_tree = dict(
            zip(
                distinct_trees,
                extract_main_texts(
                    [deserialize_tree(tree) for tree in distinct_trees], evidence
                ),
            )
        )
        texts += [text_by_tree[tree] for tree in trees[start:end]]
    return [pages["page_id"], pages["url"], texts]
