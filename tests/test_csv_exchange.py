import csv
from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import col, lit, replace, when

from navledger.plans import csv_exchange
from navledger.sources import catalog, text_store
from navledger.sources.exports import get_published_table_name
from navledger.sources.tables import read_table
from tests.awkward_tables import generate_edge_case_tables
from tests.support import read_csv_lines, get_file_mtimes, make_price_row, collect_rows


def test_external_tables_over_source_files_match_imported_tables(
    spark, awkward_dir, tmp_path
):
    for file_path, content in generate_edge_case_tables()["csv_files"]:
        (tmp_path / file_path).parent.mkdir(exist_ok=True)
        (tmp_path / file_path).write_bytes(content.encode())
    counts_df = csv_exchange.register_folders(spark, str(tmp_path), "original_files")

    assert collect_rows(counts_df) == collect_rows(
        csv_exchange.register_tables(spark, awkward_dir)
    )
    # Spark's CSV reader normalizes a file's detected line ending to LF, even inside quotes.
    content = col("content")
    normalized = when(
        content.rlike(r"\A[^\n]*\r\n"), replace(content, lit("\r\n"), lit("\n"))
    )
    files_df = read_table(spark, awkward_dir, "csv_files").withColumn(
        "content", normalized.otherwise(content)
    )
    for name in text_store.TABLE_SCHEMAS:
        imported_df = text_store.parse_typed_records(files_df, name).drop("file_path")
        assert collect_rows(spark.table(f"original_files.{name}")) == collect_rows(
            imported_df
        )


def test_register_tables_is_idempotent(spark, awkward_dir, tmp_path):
    folder = str(tmp_path / "it's here")
    first_run_rows = collect_rows(
        csv_exchange.register_tables(spark, awkward_dir, folder)
    )
    database = spark.catalog.getDatabase(catalog.derive_database_name(folder))
    assert database.description and database.locationUri.endswith("here")

    mtimes_before = get_file_mtimes(folder)
    tables_before = spark.catalog.listTables(database.name)
    assert (
        collect_rows(csv_exchange.register_tables(spark, awkward_dir, folder))
        == first_run_rows
    )
    assert (get_file_mtimes(folder), spark.catalog.listTables(database.name)) == (
        mtimes_before,
        tables_before,
    )


def test_nav_export_writes_header_and_empty_fields_and_overwrites_on_rerun(
    spark, tables, store_dir
):
    data_dir = tables(
        nav_history=[
            make_price_row(7, "2024-01-02", 1.5),
            make_price_row(None, None, float("nan")),
        ]
    )
    csv_exchange.export_nav_csv(spark, data_dir, store_dir)
    tables(nav_history=[make_price_row(7, "2024-01-03", None, "2024-01-04", live=True)])
    export_df = csv_exchange.export_nav_csv(spark, data_dir, store_dir)

    assert read_csv_lines(export_df) == [
        "scheme_code,nav_date,nav,source_name",
        ",,,",
        "7,2024-01-02,1.5,nav_history_7.csv",
        "7,2024-01-03,,nav_history_7_2024-01-04.live.csv",
    ]
    assert collect_rows(
        spark.table(get_published_table_name(store_dir))
    ) == collect_rows(export_df)
    direct_read_df = spark.read.schema(export_df.schema).csv(
        store_dir, recursiveFileLookup=True
    )
    assert direct_read_df.isEmpty()


def test_metadata_export_preserves_characters_and_overwrites_on_rerun(
    spark, tables, store_dir
):
    name = ' A, "B"\r\nC\\ निधि '
    data_dir = tables(scheme_metadata=[(7, "", None, "Debt ", name)])
    for _ in range(2):
        export_df = csv_exchange.export_metadata_csv(spark, data_dir, store_dir)
    expected = {(None, None, "Debt ", 7, name, "scheme_metadata_7.csv"): 1}
    assert (
        collect_rows(export_df)
        == collect_rows(spark.table(get_published_table_name(store_dir)))
        == expected
    )
    with open(export_df.inputFiles()[0].removeprefix("file://"), newline="") as file:
        assert list(csv.reader(file)) == [
            export_df.columns,
            ["", "", "Debt ", "7", name, "scheme_metadata_7.csv"],
        ]


def test_returns_report_includes_cutoff_date_and_invalid_prices(spark, tables):
    data_dir = tables(
        schemes=[(1, "Alder"), (1, "Birch, Inc"), (2, ""), (3, "Too old")],
        nav_history=[
            *(make_price_row(1, day, 8.0) for day in ("2020-01-01", "2020-01-02")),
            make_price_row(1, "2020-01-02", 4.0, loaded="2024-12-03"),
            make_price_row(1, "2025-01-31", 5.0),
            make_price_row(2, "2024-01-02", 0.0),
            *(
                make_price_row(code, day, 1.0)
                for code, day in ((3, "2020-01-01"), (4, "2024-01-02"))
            ),
        ],
    )
    assert read_csv_lines(csv_exchange.export_scheme_returns(spark, data_dir)) == [
        "scheme_code,scheme_name,start_date,start_nav,latest_date,latest_nav,return_percentage",
        '1,"Birch, Inc",2020-01-02,4.0,2025-01-31,5.0,25.0',
        "2,,2024-01-02,0.0,2024-01-02,0.0,",
    ]


def test_import_compacts_small_source_files(spark, sample_dir):
    imported_df = csv_exchange.import_nav_csv(spark, sample_dir)
    assert (
        len(imported_df.inputFiles()) * 10
        < imported_df.select("file_path").distinct().count()
    )


@pytest.mark.parametrize(
    ("sql", "expected"),
    [
        ("SELECT count(*), max(nav_date) FROM nav_history; ", [(2, date(2024, 1, 3))]),
        (
            """WITH newest AS (
                SELECT * FROM nav_history WHERE nav_date = (
                    SELECT max(nav_date) FROM nav_history other
                    WHERE other.scheme_code = nav_history.scheme_code))
            SELECT '{' || scheme_name || '}', nav FROM newest JOIN schemes USING (scheme_code)
            ORDER BY nav LIMIT 1 -- a closing remark""",
            [("{Alder}", 2.0)],
        ),
    ],
)
def test_exports_arbitrary_query_results(spark, tables, sql, expected):
    prices = [
        make_price_row(7, "2024-01-02", 1.0),
        make_price_row(7, "2024-01-03", 2.0),
    ]
    data_dir = tables(nav_history=prices, schemes=[(7, "Alder")])
    assert collect_rows(
        csv_exchange.export_query_result(spark, data_dir, sql=sql)
    ) == Counter(expected)
    assert not spark.catalog.tableExists("nav_history")


def test_single_column_export_preserves_nulls(spark, sample_dir):
    export_df = csv_exchange.export_query_result(
        spark, sample_dir, sql="SELECT nav FROM nav_history"
    )
    prices_df = read_table(spark, sample_dir, "nav_history").select("nav")
    assert export_df.count() == prices_df.count() > prices_df.dropna().count()
    assert prices_df.exceptAll(export_df).isEmpty()


def test_export_distinguishes_null_empty_string_and_null_marker(
    spark, tables, store_dir
):
    names = [None, "", " ", "\\N", "\\\\N", "N", '""', "#", "\n"]
    data_dir = tables(schemes=[(1, name) for name in names])
    for columns in ("*", "scheme_name"):
        sql = f"SELECT {columns} FROM schemes"
        export_df = csv_exchange.export_query_result(spark, data_dir, store_dir, sql)
        assert collect_rows(export_df, "scheme_name") == {(name,): 1 for name in names}


def test_default_report_counts_all_schemes_and_prices(spark, tables):
    data_dir = tables(
        schemes=[(1, "a"), (1, "b"), (6, "listed only"), (None, "no code")],
        scheme_metadata=[
            (*row, "", "", "") for row in enumerate(["A", "A", "", None], 1)
        ],
        nav_history=[
            make_price_row(code, "2024-01-02", 1.0) for code in (1, 1, 3, 4, 5, None)
        ],
    )
    nav_date = date(2024, 1, 2)
    report_df = csv_exchange.export_query_result(spark, data_dir)
    assert collect_rows(report_df) == {
        ("A", 2, 2, nav_date): 1,
        (None, 4, 4, nav_date): 1,
    }
