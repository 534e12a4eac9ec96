"""End-to-end tests for the report and CLI, from input CSV files to output CSV directories."""

import logging

import pytest

from deedlens import cli
from deedlens.operators.reshape import to_series
from deedlens.plans import (
    combinations_sql,
    ingest,
    price_drivers_sql,
    price_matrix_sql,
    refresh,
    refresh_sql,
    renovation_sql,
    report,
)
from deedlens.schema import SALE_COLUMNS
from deedlens.sources.csv import read_csv, write_csv
from deedlens.sources.tables import read_sales, read_table
from tests import datasets
from tests.compare import (
    assert_matches_sql,
    assert_rows,
    assert_files_sorted_and_bounded,
    connect,
)


def assert_report(spark, output_dir, data_dir, output_names):
    """Assert that each output has one part file with the results for the sales in ``data_dir``."""
    assert {
        path.name: len(list(path.glob("part-*"))) for path in output_dir.iterdir()
    } == {f"{name}.csv": 1 for name in output_names}
    outputs = {
        name: read_csv(spark, str(output_dir / f"{name}.csv")) for name in output_names
    }
    assert_matches_sql(outputs["q1"], combinations_sql.EXTREME_GROUPS, data_dir)
    assert_matches_sql(outputs["q3"], renovation_sql.RENOVATION_STATS, data_dir)
    year_cols = [
        outputs["q2"][year].cast("double") for year in outputs["q2"].columns[1:]
    ]
    matrix = outputs["q2"].select("zipcode", *year_cols)
    cells = matrix.unpivot("zipcode", None, "year_label", "avg_price")
    sparse_sql = f"SELECT * EXCLUDE (position) FROM ({price_matrix_sql.SPARSE_MATRIX})"
    assert_matches_sql(cells, sparse_sql, data_dir)
    if "q2_more" in output_names:
        filled = to_series(outputs["q2_more"], ["zipcode"], "yr_built", "avg_price")
        assert_matches_sql(filled, price_matrix_sql.FILLED_MATRIX, data_dir)
    ranked_rows = [
        (*row, rank) for rank, row in enumerate(outputs["q4"].collect(), start=1)
    ]
    assert_rows(
        ranked_rows, connect(data_dir).sql(price_drivers_sql.RANKED_FEATURES).fetchall()
    )


def test_report_overwrites_output_of_interrupted_run(
    spark, awkward_dir, tmp_path, caplog
):
    input_path = str(tmp_path / "sales.csv")
    output_dir = tmp_path / "out"
    write_csv(read_sales(spark, awkward_dir), input_path)
    (output_dir / "q2.csv").mkdir(parents=True)
    (output_dir / "q2.csv" / "part-00007.csv").write_text("zipcode\n1\n")

    with caplog.at_level(logging.INFO, "deedlens"):
        summary = report.run_report(spark, input_path, str(output_dir)).first()
    assert_report(spark, output_dir, awkward_dir, ["q1", "q2", "q2_more", "q3", "q4"])
    (premium,) = connect(awkward_dir).sql(renovation_sql.PREMIUM).fetchall()
    assert summary.q3_difference == pytest.approx(premium[2])
    assert ", ".join(summary.q4_top) in caplog.text and "if renovated" in caplog.text


def test_extra_columns_are_ranked_but_small_ids_are_not(spark, tmp_path):
    rows = [f"{n},{n},,{1000 * n}{',' * 18},{2 * n}" for n in range(1, 5)]
    (tmp_path / "in.csv").write_text(
        "\n".join([",".join([*SALE_COLUMNS, "garages"]), *rows])
    )
    summary = report.run_report(spark, str(tmp_path / "in.csv"), str(tmp_path / "out"))
    assert_rows(summary, [(1, 1, 2500.0, None, None, ["garages"])])
    assert read_csv(spark, str(tmp_path / "out" / "q4.csv")).count() == 20


def test_cluster_report_excludes_malformed_lines(spark, awkward_dir, tmp_path):
    archive = f"{awkward_dir}/house_csv_lines.parquet"
    summary_dir = str(tmp_path / "summary")
    options = ["--restore-from", archive, "--save", summary_dir]
    cli.main(["cluster-report", tmp_path.as_uri(), *options], spark)

    loaded = ingest.load_validated(spark, awkward_dir).select(*SALE_COLUMNS)
    loaded.write.parquet(str(tmp_path / "loaded" / "house_sales.parquet"))
    assert_report(
        spark, tmp_path / "output", str(tmp_path / "loaded"), ["q1", "q2", "q3", "q4"]
    )
    assert spark.read.parquet(summary_dir).first().sales_read == loaded.count()


def test_chart_tables_are_built_from_csv_and_overwritten_on_rerun(
    spark, awkward_dir, tmp_path
):
    input_path = str(tmp_path / "sales.csv")
    output_dir = str(tmp_path / "out")
    write_csv(read_sales(spark, awkward_dir), input_path)
    cli.main(
        ["charts", input_path, output_dir, "--low-tail", "0.5", "--high-tail", "0.5"],
        spark,
    )
    scatter = read_table(spark, output_dir, "chart_scatter")
    assert scatter.filter("is_significant != isnotnull(avg_price)").isEmpty()

    cli.main(["charts", input_path, output_dir], spark)
    sql_by_table = {
        "chart_scatter": combinations_sql.LABELLED_GROUPS,
        "chart_flipped_matrix": price_matrix_sql.TRANSPOSED_MATRIX,
        "chart_lines": price_matrix_sql.SERIES_PANELS,
    }
    for name, sql in sql_by_table.items():
        assert_matches_sql(read_table(spark, output_dir, name), sql, awkward_dir)


def test_load_merge_report_pipeline_is_idempotent(spark, tmp_path):
    house = {
        "bathrooms": 1.0,
        "sqft_living": 90,
        "zipcode": 1,
        "yr_built": 1950,
        "yr_renovated": 0,
    }

    def make_sale(sale_id, price):
        fields = house | {"sale_id": sale_id, "bedrooms": sale_id, "price": price}
        return dict.fromkeys(SALE_COLUMNS) | fields

    # The last line is intentionally malformed.
    lines = [
        datasets.HEADER,
        *(datasets.csv_line(make_sale(n, 100.0 * n)) for n in (3, 4)),
        "oops",
    ]
    feed = [
        datasets.make_delivery(1, make_sale(4, 900.0), 2),
        datasets.make_delivery(2, make_sale(5, 500.0)),
    ]
    feed.append(datasets.make_delivery(3, {"sale_id": 1}, 2, voided=True))
    data_dir = datasets.write_tables(
        tmp_path / "data",
        house_sales=[make_sale(1, 100.0), make_sale(2, 200.0)],
        house_csv_lines=datasets.make_csv_line_rows("new.csv", lines),
        sale_feed=feed,
    )
    output_dir = str(tmp_path / "out")
    options = report.ReportOptions(0.5, 1, 0, top_features=1)
    for _ in range(2):
        summary = refresh.refresh_folder(spark, data_dir, output_dir, options)
        assert_rows(summary, [(4, 3, 475.0, None, ["bedrooms"])])
    extremes = read_csv(spark, f"{output_dir}/q1.csv").select("bedrooms", "avg_price")
    assert_rows(extremes, [(2, 200.0), (3, 300.0), (4, 900.0)])
    flags = read_table(spark, output_dir, "chart_scatter").select(
        "bedrooms", "is_significant"
    )
    assert_rows(flags, [(2, True), (3, True), (4, True), (5, False)])
    assert_rows(
        ingest.LoadTables.under(spark, output_dir).quarantine.read(),
        [("new.csv", 4, "oops")],
    )


def test_broad_report_stores_sales_in_sorted_bounded_files(
    spark, awkward_dir, tmp_path, sort_bytes
):
    summary = refresh.broad_report(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(summary, refresh_sql.BROAD_REPORT, awkward_dir)
    assert_files_sorted_and_bounded(
        tmp_path / "broad_report" / "stored_sales", sort_bytes
    )


def test_cli_lists_and_runs_jobs_by_name(spark, small_dir, tmp_path, capsys):
    cli.main(["jobs"])
    assert "renovation.renovation_stats" in capsys.readouterr().out
    cli.main(
        ["run", "renovation.renovation_stats", small_dir, "--work-dir", str(tmp_path)],
        spark,
    )
    assert "AveragePrice" in capsys.readouterr().out and (tmp_path / "q3.csv").is_dir()


@pytest.mark.parametrize(
    "arguments",
    [["no.such_job", "."], ["renovation.premium", ".", "--every", "1 hour"]],
)
def test_cli_rejects_invalid_arguments_before_spark_starts(arguments):
    with pytest.raises(SystemExit):
        cli.main(["run", *arguments])
