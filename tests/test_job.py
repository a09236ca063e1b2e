"""The whole search-term job from a delimited file, the incremental report load, staged
tables and the join-based word lookup.

Each job is checked against its parts run separately (exact equality), against a
rerun (the output is replaced, never appended), or against a batch computation.
"""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from textlake.functions import lexicon
from textlake.operators import features as FT
from textlake.operators import words as W
from textlake.plans import job, reports
from textlake.plans.text import report_lines
from textlake.session import checkpoint_root
from textlake.sources import delimited as D
from textlake.sources import tables as T
from textlake.sources.lexicons import contraction_table, load_contraction_map, load_slang_map, read_delimited_lexicon
from textlake.sources.staging import IncrementalReportLoad


def local(path: str) -> str:
    return path[len("file:") :] if path.startswith("file:") else path


@pytest.fixture(scope="module")
def delivered(spark, tiny):
    """The small report table written as a tab-separated delivery with a header."""
    path = f"{checkpoint_root(spark)}/test-job/delivered"
    D.write_delimited(T.query_reports(spark, tiny), path, sep="\t")
    return path


def test_job_from_a_delimited_file_equals_its_parts(spark, tiny, delivered):
    out = f"{checkpoint_root(spark)}/test-job/output"
    result = job.run_search_term_job(spark, delivered, "\t", "query", "keyword", "category", out, lexicon_folder=tiny)
    assert result.rows_read == T.query_reports(spark, tiny).count()
    assert result.test_rows > 0 and 0.0 <= result.accuracy <= 1.0
    written = D.read_written(spark, out, job.OUTPUT_SCHEMA)
    assert written.columns == [f.name for f in job.OUTPUT_SCHEMA.fields]
    parts = glob.glob(local(out) + "/part-*")
    assert parts and all(open(p).readline().startswith("line_id\tloaded_at\tsimilarity") for p in parts)

    rows = T.query_reports(spark, tiny).select(*T.REPORT_KEY, "category", "query", "keyword")
    prepared = job.prepare(rows, load_contraction_map(spark, tiny), load_slang_map(spark, tiny))
    scored = FT.column_similarity(prepared, "query", "keyword")
    expected = {(r.line_id, r.loaded_at): (r.category, r.query, r.keyword, r.similarity) for r in scored.collect()}
    got = written.collect()
    assert len(got) == len(expected)
    for r in got:
        category, query, keyword, similarity = expected[(r.line_id, r.loaded_at)]
        assert (r.category, r.query, r.keyword) == (category, query, keyword)
        assert r.similarity == pytest.approx(similarity, abs=1e-12)
        assert (r.label is None) == (r.category is None)
        assert r.prediction is not None

    job.run_search_term_job(spark, delivered, "\t", "query", "keyword", "category", out, lexicon_folder=tiny)
    assert D.read_written(spark, out, job.OUTPUT_SCHEMA).count() == len(expected)


def test_clean_first_order_lets_the_cleaners_act(spark, tiny):
    rows = T.query_reports(spark, tiny).select(*T.REPORT_KEY, "category", "query", "keyword")
    maps = load_contraction_map(spark, tiny), load_slang_map(spark, tiny)
    first = {(r.line_id, r.loaded_at): r.query for r in job.prepare(rows, *maps, order="normalize_first").collect()}
    clean = {(r.line_id, r.loaded_at): r.query for r in job.prepare(rows, *maps, order="clean_first").collect()}
    shared = set(first) & set(clean)
    assert shared and any(first[k] != clean[k] for k in shared)
    with pytest.raises(ValueError):
        job.prepare(rows, *maps, order="sideways")


def test_incremental_load_in_small_runs_equals_latest_lines(spark, sf001):
    state = f"{checkpoint_root(spark)}/test-load/reports"
    delivered = T.query_reports(spark, sf001)
    loader = IncrementalReportLoad(spark, state)
    assert loader.run(delivered, max_files=3) == 3
    runs = loader.run_all(delivered, max_files=7)
    assert runs > 1
    assert loader.run_all(delivered) == 0
    cols = ["line_id", "loaded_at", "keyword_id", "query", "clicks", "cost"]
    got = sorted(loader.current().select(*cols).collect())
    expected = sorted(reports.latest_report_lines(spark, sf001).select(*cols).collect())
    assert got == expected


def test_staged_table_keeps_every_row(spark, tiny):
    staged = job.load_report_table(spark, tiny)
    n = staged.count()
    assert n == T.query_reports(spark, tiny).count()
    assert [f.dataType for f in staged.schema.fields] == [f.dataType for f in T.REPORT_SCHEMA.fields]
    assert job.load_report_table(spark, tiny).count() == n


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_join_lookup_equals_literal_map(spark, request, which):
    folder = request.getfixturevalue(which)
    lines = report_lines(spark, folder, "query")
    mapping = load_contraction_map(spark, folder)
    expected = {
        (r.line_id, r.loaded_at): r.query
        for r in lines.select(*T.REPORT_KEY, lexicon.replace_words("query", mapping).alias("query")).collect()
    }
    table = contraction_table(spark, folder)
    joined = W.replace_words_by_join(lines, "query", table, T.REPORT_KEY, "original", "replacement")
    got = {(r.line_id, r.loaded_at): r.query for r in joined.collect()}
    assert got == expected
    assert sum(1 for k, v in expected.items() if v is not None) > 0


def test_columns_are_found_by_the_header(spark, tiny, delivered, tmp_path):
    renamed = T.query_reports(spark, tiny).select(
        F.col("keyword").alias("matched"), F.col("query").alias("search"), "clicks", "category", *T.REPORT_KEY
    )
    D.write_delimited(renamed, f"{tmp_path}/in", sep=";")
    (tmp_path / "contractions.csv").write_text("original,replacement\ncan't,cannot\n")
    (tmp_path / "slang.csv").write_text("Slang`Meaning\nbrb,be right back\n")
    lists = {
        "contractions": read_delimited_lexicon(spark, f"{tmp_path}/contractions.csv", ",", "original", "replacement"),
        "slang": read_delimited_lexicon(spark, f"{tmp_path}/slang.csv", "`", "Slang", "Meaning"),
    }
    results = []
    for path, sep, names in ((delivered, "\t", ("query", "keyword")), (f"{tmp_path}/in", ";", ("search", "matched"))):
        out = f"{tmp_path}/out-{names[0]}"
        job.run_search_term_job(spark, path, sep, *names, "category", out, single_file=True, **lists)
        assert len(glob.glob(f"{out}/part-*")) == 1
        rows = D.read_written(spark, out, job.OUTPUT_SCHEMA).select(*T.REPORT_KEY, "query", "keyword", "category")
        results.append(sorted(rows.collect(), key=str))
    assert results[0] == results[1] and results[0]
    with pytest.raises(ValueError, match="no column .*, query, .*names matched"):
        D.read_delimited(spark, f"{tmp_path}/in", T.REPORT_SCHEMA, sep=";")


def test_rows_that_do_not_parse_are_kept_apart(spark, tmp_path):
    # Made up for the test: the second row's number is none.
    (tmp_path / "in.csv").write_text("text,n\ngood,1\nbad,x\n")
    read = D.read_delimited(spark, f"{tmp_path}/in.csv", StructType.fromDDL("n long, text string"), sep=",")
    assert [tuple(r) for r in read.rows.collect()] == [(1, "good")]
    assert read.rejected_count() == 1


def test_exported_texts_lose_edge_spaces_only(spark, odd):
    got = {(r.line_id, r.loaded_at): (r.query, r.keyword) for r in job.export_scores_tsv(spark, odd).collect()}
    lines = report_lines(spark, odd, "query", "keyword").where("query is not null and keyword is not null").collect()
    assert got == {(r.line_id, r.loaded_at): (r.query.strip(" ") or None, r.keyword.strip(" ") or None) for r in lines}


def test_the_job_numbers_rows_of_a_file_without_ids(spark, tiny, tmp_path):
    # Made up for the test: quoted line breaks, an empty field and a quoted empty text.
    lines = ["Keyword,Query,Category,More"]
    for i in range(60):
        lines += [f'shoes number {i},"running shoes\n{chr(97 + i % 26)}{"x" * (5 + i)}",{"Sport" if i % 2 else "Travel"},1']
    lines += [lines[5].replace("Travel", "Other"), ",no keyword,Sport,1", '"",empty keyword,Sport,1', "key,,Sport,1"]
    (tmp_path / "in.csv").write_text("\n".join(lines) + "\n")
    run = lambda: job.run_search_term_job(
        spark, f"{tmp_path}/in.csv", ",", "Query", "Keyword", "Category", f"{tmp_path}/out", lexicon_folder=tiny, number_rows=True
    )
    assert run().rows_read == 64
    rows = sorted(D.read_written(spark, f"{tmp_path}/out", job.NUMBERED_SCHEMA).collect())
    assert len({r.id for r in rows}) == len(rows) == 61
    assert [r.keyword for r in rows[:60]] == ["shoes number"] * 60 and rows[60].keyword == ""
    assert [r.category for r in rows[:60]] == ["Sport" if i % 2 else "Travel" for i in range(60)]
    run()
    assert sorted(D.read_written(spark, f"{tmp_path}/out", job.NUMBERED_SCHEMA).collect()) == rows


def test_rows_of_a_single_file_are_computed_in_parallel(spark, tmp_path):
    D.write_delimited(spark.range(0, 40, 1, 4).select("id", F.spark_partition_id().alias("task")), f"{tmp_path}/out", single_file=True)
    assert len(list((tmp_path / "out").glob("part-*.csv"))) == 1
    rows = D.read_written(spark, f"{tmp_path}/out", StructType.fromDDL("id long, task int")).collect()
    assert sorted(r.id for r in rows) == list(range(40)) and len({r.task for r in rows}) == 4


def test_a_stop_leaves_the_old_output_whole(spark, tmp_path, monkeypatch):
    schema, out = StructType.fromDDL("n long"), f"{tmp_path}/out"
    read = lambda: [r.n for r in D.read_written(spark, out, schema).collect()]
    D.write_delimited(spark.range(3).toDF("n").coalesce(1), out)

    # The write itself fails: a task meets an error.
    broken = spark.range(9).select(F.when(F.col("id") < 8, F.col("id")).otherwise(F.raise_error(F.lit("stop"))).cast("long").alias("n"))
    with pytest.raises(Exception, match="stop"):
        D.write_delimited(broken, out)
    assert read() == [0, 1, 2]

    # The job stops between the two moves that replace the folder.
    D.write_delimited(spark.range(5).toDF("n").coalesce(1), out)
    (tmp_path / "out").rename(tmp_path / "_versions" / "_out.9999999999999999999")
    assert read() == [0, 1, 2, 3, 4]
    D.write_delimited(spark.range(1).toDF("n"), out)
    assert read() == [0]
    assert spark.read.csv(f"{tmp_path}/*", header=True).count() == 1  # hidden folders aren't read
