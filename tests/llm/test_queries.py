"""Test the corpus queries against the sample tables."""

import html
import re
import zlib

import duckdb
import numpy as np
import pandas as pd
import pytest

from rigline.llm import queries
from rigline.plain_sql import build_statement
from tests.compare import assert_same_rows
from tests.plans import explain_plan, written_plans


def join_with_inputs(result, data_dir, table_name="documents"):
    return result.toPandas().merge(
        pd.read_parquet(f"{data_dir}/{table_name}.parquet"), validate="1:1"
    )


def assign_folds(pdf, n_folds):
    return pdf["doc_id"].map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % n_folds)


@pytest.mark.parametrize(
    "name",
    [
        "exact_dedup",
        "substring_dedup",
        "jaccard_join",
        "divergence_audit",
        "decontamination",
    ],
)
def test_results_match_plain_sql_and_plans_are_fully_distributed(
    spark, larger_dir, set_conf, name
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with written_plans() as plans:
        result = getattr(queries, name)(spark, larger_dir)
    assert not re.findall(
        "NestedLoop|Cartesian|Broadcast|SinglePart",
        "".join([*plans, explain_plan(result)]),
    )
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark"):
            connection.read_parquet(f"{larger_dir}/{table_name}.parquet").create_view(
                table_name
            )
        assert_same_rows(result, connection.sql(build_statement(name)).to_arrow_table())


@pytest.mark.parametrize("name", ["licence_scan", "source_mix", "quality_rules"])
def test_native_query_plans_have_no_python_operators(spark, larger_dir, name):
    with written_plans() as plans:
        plans.append(explain_plan(getattr(queries, name)(spark, larger_dir)))
    assert not re.findall(
        "NestedLoop|Cartesian|Python|Pandas|Arrow|ExistingRDD", "".join(plans)
    )


def test_quality_classifier_held_out_accuracy(spark, larger_dir):
    pdf = join_with_inputs(
        queries.quality_classifier(spark, larger_dir), larger_dir, "labels"
    )
    assert (pdf["held_out"] == (assign_folds(pdf, 4) == 2)).all()
    assert pdf.query("held_out").eval("predicted == quality").mean() >= 0.98


def test_language_id_held_out_accuracy(spark, larger_dir):
    pdf = join_with_inputs(queries.language_id(spark, larger_dir), larger_dir)
    assert (pdf["held_out"] == (assign_folds(pdf, 5) == 0)).all()
    assert pdf.query("held_out").eval("lang_pred == lang").mean() >= 0.97


def test_html_extraction_returns_article_text(spark, larger_dir):
    pdf = join_with_inputs(
        queries.html_extraction(spark, larger_dir), larger_dir, "pages"
    )
    for page in pdf.itertuples():
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page.html)[1]
        )
        lines = (" ".join(html.unescape(block).split()) for block in blocks)
        assert page.text == "\n".join(filter(None, lines))


def test_whitened_embeddings_match_dense_eigendecomposition(spark, larger_dir):
    pdf = queries.embedding_whitening(spark, larger_dir).toPandas()
    embeddings = pd.read_parquet(f"{larger_dir}/embeddings.parquet").sort_values(
        "vec_id"
    )
    points = (
        np.floor(1024 * np.stack(embeddings["embedding"]).astype(float)).astype(int)
        + 100_000
    )
    eigenvalues, eigenvectors = (
        array[..., ::-1] for array in np.linalg.eigh(np.cov(points.T, bias=True))
    )
    expected = (
        (points - points.mean(axis=0)) @ eigenvectors[:, :8] / np.sqrt(eigenvalues[:8])
    )

    actual = pdf.pivot(index="vec_id", columns="component")
    whitened = actual["whitened"].to_numpy(float)
    signs = np.sign((whitened * expected).sum(axis=0))
    np.testing.assert_allclose(whitened, expected * signs, rtol=0, atol=1e-10)
    np.testing.assert_allclose(
        actual["explained"].iloc[-1], eigenvalues[:8] / eigenvalues.sum(), rtol=1e-12
    )
    deviations = ((len(points) * points - points.sum(axis=0)) ** 2).sum(axis=1)
    assert actual["deviation"][8].tolist() == deviations.tolist()
    assert set(pdf["n"]) == {len(points)} and pdf["identity_error"].max() < 1e-12
