"""End-to-end tests for the CLI commands, from input text files to published output."""

import shutil
from datetime import date

import pytest

from offerlab.cli import main
from offerlab.operators.ratings import compute_recency_ratings
from offerlab.plans import ratings_sql, streams_sql
from offerlab.plans.common import copy_offer_store
from offerlab.plans.directory import QUERIES
from offerlab.runtime import setting
from offerlab.sources.database import JDBC_CONF_PREFIX, embedded_database
from offerlab.sources.exports import read_preferences, read_recommendations
from offerlab.sources.layouts import RATING, WIDE
from offerlab.sources.store import Store
from offerlab.streaming.ingest import StreamLoader
from tests import example
from tests.helpers import (
    assert_matches_sql,
    assert_rows,
    make_offers_df,
    rows,
    write_lines,
)


def run(*arguments):
    main([str(argument) for argument in arguments])


def table(spark, path, name):
    store = Store(spark, path)
    return store.read(store.tables[name])


@pytest.fixture
def wide(spark, tmp_path):
    return write_lines(tmp_path / "wide.csv", example.WIDE_LINES)


@pytest.fixture
def catalog(tmp_path):
    return write_lines(tmp_path / "catalog.csv", example.CATALOG_LINES)


@pytest.fixture
def inbox_of(tmp_path, odd):
    def create_inbox(name):
        (tmp_path / "inbox").mkdir()
        shutil.copy(f"{odd.folder}/{name}.parquet", tmp_path / "inbox")
        return tmp_path / "inbox"

    return create_inbox


def test_recommend_writes_offers_to_database(spark, tmp_path, wide, catalog):
    with embedded_database(spark) as database, setting(
        spark, f"{JDBC_CONF_PREFIX}url", database.url
    ):
        database.create(make_offers_df(spark, example.STORED_OFFERS))
        run(
            "recommend",
            wide,
            catalog,
            1,
            9,
            "--workspace",
            tmp_path / "work",
            "--database",
        )
        offers = rows(database.offers(), "user_id", "mcc")
    assert offers == [(1, "DINING"), (1, "STATIONERY"), (3, "KEEP"), (1, None)]
    assert (
        rows(read_preferences(spark, f"{tmp_path}/work/preferences")) == example.RATINGS
    )


def test_recommend_to_file_writes_csv_from_compact_feed(spark, tmp_path):
    compact_path = write_lines(tmp_path / "compact.csv", example.COMPACT_LINES, "\r\n")
    output_dir = tmp_path / "best"
    run(
        "recommend-to-file",
        compact_path,
        output_dir,
        3,
        "--workspace",
        tmp_path / "work",
        "--top",
        3,
        "--unseen-only",
    )
    lines = [
        line.split(",")
        for path in output_dir.glob("*.csv")
        for line in path.read_text().splitlines()
    ]
    assert sorted(line[:2] for line in lines) == [["3", "10"], ["3", "20"]]
    assert float(lines[0][2]) >= float(lines[1][2])


def test_rescore_and_backfill_populate_empty_store(spark, tmp_path, odd):
    run("rescore", odd.folder, odd.feed(WIDE).path, "--offer-store", tmp_path)
    rescored_users = set(rows(table(spark, tmp_path, "offers"), "user_id"))
    run("backfill", odd.folder, "--offer-store", tmp_path)
    users_with_offers = set(rows(table(spark, tmp_path, "offers"), "user_id"))
    assert (
        rescored_users
        < users_with_offers
        == rescored_users | set(rows(odd.model().users, "user_id"))
    )


@pytest.mark.parametrize(
    ("command", "name", "n_rows"),
    [
        ("load", "wide_rows", 9),
        ("load --whole-files", "verdicts", 1),
        ("load --layout compact", "quarantine", 9),
        ("check --layout compact", "quarantine", 9),
        ("append-history", "history", 9),
        ("merge-ratings", "ratings", 6),
        ("merge-catalog", "catalog", 4),
    ],
)
def test_loading_commands(spark, tmp_path, wide, catalog, command, name, n_rows):
    run(
        *command.split(),
        catalog if name == "catalog" else wide,
        "--store",
        tmp_path / "store",
    )
    run("table", tmp_path / "store", name, "--output", tmp_path / "rows")
    assert spark.read.parquet(f"{tmp_path}/rows").count() == n_rows


def test_repair_loads_quarantined_lines(spark, tmp_path):
    # The semicolon-delimited line is a synthetic malformed record.
    feed_path = write_lines(
        tmp_path / "wide.csv",
        [*example.WIDE_LINES, example.WIDE_LINES[0].replace(",", ";")],
    )
    run("load", feed_path, "--store", tmp_path / "store")
    run("repair", "--store", tmp_path / "store")
    assert [
        table(spark, tmp_path / "store", name).count()
        for name in ("wide_rows", "quarantine")
    ] == [10, 0]


def test_retrain_requires_saved_model(tmp_path, odd, capsys):
    with pytest.raises(SystemExit, match="1"):
        run("retrain", odd.folder, "--workspace", tmp_path)
    assert "No model has been saved" in capsys.readouterr().err


def test_strict_load_exits_with_error_message(tmp_path, wide, capsys):
    with pytest.raises(SystemExit, match="1"):
        run(
            "load",
            wide,
            "--layout",
            "compact",
            "--strict",
            "--store",
            tmp_path / "store",
        )
    assert "Line 1 of compact file" in capsys.readouterr().err


def test_database_option_requires_jdbc_url(spark, capsys):
    with pytest.raises(SystemExit, match="2"):
        run("withdraw", 1, "--database")
    assert f"{JDBC_CONF_PREFIX}url" in capsys.readouterr().err


def test_lists_and_runs_queries(spark, tmp_path, odd, capsys):
    run("queries")
    assert [
        line.split(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(QUERIES)
    run("query", "candidate_pool", odd.folder, "--output", tmp_path / "pool")
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/pool"), odd.folder, ratings_sql.CANDIDATE_POOL
    )


def test_query_applies_and_validates_parameter_overrides(spark, tmp_path, odd, capsys):
    overrides = ["--set", "as_of=2024-02-01", "--set", "half_life_days=7"]
    run(
        "query",
        "recency_weighted_ratings",
        odd.folder,
        *overrides,
        "--output",
        tmp_path / "rows",
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/rows"),
        rows(compute_recency_ratings(odd.transactions, date(2024, 2, 1), 7)),
    )
    for invalid_override, message in (
        ("speed=3", "no parameter speed"),
        ("as_of=soon", "as_of: "),
    ):
        with pytest.raises(SystemExit, match="2"):
            run(
                "query",
                "recency_weighted_ratings",
                odd.folder,
                "--set",
                invalid_override,
            )
        assert message in capsys.readouterr().err


@pytest.mark.parametrize("content", ["offers", "history", "ratings", "catalog"])
def test_store_initializes_once_and_compaction_preserves_rows(
    spark, tmp_path, odd, content, capsys
):
    run("start", content, odd.folder, "--store", tmp_path)
    initial_rows = rows(table(spark, tmp_path, content))
    with pytest.raises(SystemExit, match="2"):
        run("start", content, odd.folder, "--store", tmp_path)
    run("compact", tmp_path, content)
    assert initial_rows and "commit_id=00000001" in capsys.readouterr().out
    assert_rows(table(spark, tmp_path, content), initial_rows)


def test_fold_in_enables_recommendations_for_new_users(spark, tmp_path, odd):
    workspace = tmp_path / "work"
    output_dir = str(tmp_path / "best")
    new_user_id = 20
    run("start", "model", odd.folder, "--store", workspace)
    run(
        "export-recommendations",
        odd.folder,
        output_dir,
        new_user_id,
        "--model",
        workspace,
        "--top",
        2,
    )
    assert rows(read_recommendations(spark, output_dir)) == []
    run("fold-in", odd.folder, "--workspace", workspace)
    run(
        "export-recommendations",
        odd.folder,
        output_dir,
        new_user_id,
        "--model",
        workspace,
        "--top",
        2,
    )
    assert rows(read_recommendations(spark, output_dir), "user_id", "position") == [
        (new_user_id, 1),
        (new_user_id, 2),
    ]


def test_training_commands_apply_hyperparameters(spark, tmp_path, odd):
    run(
        "train",
        odd.feed(RATING).path,
        "--workspace",
        tmp_path / "new",
        "--ranks",
        3,
        "--iterations",
        1,
    )
    run("warm-start", odd.folder, "--workspace", tmp_path / "warm", "--iterations", 2)
    assert Store(spark, tmp_path / "new").notes["model_rank"] == 3
    assert Store(spark, tmp_path / "warm").notes["iterations"] == 2


def test_stream_ingest_control_totals_match_sql(spark, tmp_path, odd, inbox_of):
    run("stream-ingest", inbox_of("wide_lines"), tmp_path / "out")
    totals = StreamLoader(spark, f"{tmp_path}/out", WIDE).control_totals()
    assert_matches_sql(totals, odd.folder, streams_sql.STREAM_INGEST_FILES)


@pytest.mark.parametrize(
    ("command", "source", "name", "statement"),
    [
        ("stream-ratings", "card_transactions", "ratings", "STREAM_PREFERENCE_RATINGS"),
        (
            "stream-weekly-counts",
            "card_transactions",
            "weekly_counts",
            "STREAM_WEEKLY_CATEGORY_COUNTS",
        ),
        (
            "stream-first-purchases {}",
            "wide_lines",
            "first_purchases",
            "STREAM_FIRST_PURCHASES",
        ),
        ("stream-requests {}", "offer_requests", "offers", "STREAM_OFFER_REQUESTS"),
        (
            "stream-retire --layout compact {}",
            "compact_lines",
            "offers",
            "STREAM_RETIRE_BOUGHT_OFFERS",
        ),
    ],
)
def test_streaming_commands_write_expected_tables(
    spark, odd, inbox_of, command, source, name, statement
):
    path = copy_offer_store(odd).path
    run(*command.format(odd.folder).split(), inbox_of(source), "--store", path)
    metadata_cols = ["action", "merged_in"] + (
        [] if source == "offer_requests" else ["requested_at"]
    )
    assert_matches_sql(
        table(spark, path, name).drop(*metadata_cols),
        odd.folder,
        getattr(streams_sql, statement),
    )
