"""Tests that text exports are lossless, preserve ordering and overwrite only previous exports."""

from itertools import groupby

import pytest

from offerlab.runtime import create_local_df, setting
from offerlab.sources.exports import (
    read_preferences,
    read_recommendations,
    write_preferences,
    write_recommendations,
)
from tests.helpers import make_failing_df, make_ratings_df, rows, write_lines


def test_preferences_round_trip_and_overwrite_previous_export(spark, tmp_path):
    ratings = [
        (-(2**63), 2**63 - 1, 1 / 3),
        (0, 1, 5e-4),
        (1, 2, 0.1 + 0.2),
        (2, 3, 5e-324),
        (3, 4, 1e22),
    ]
    write_preferences(
        make_ratings_df(spark, [(9, 9, 9.0)] * 20).repartition(20), str(tmp_path)
    )
    write_preferences(make_ratings_df(spark, ratings), str(tmp_path))
    assert rows(read_preferences(spark, str(tmp_path))) == ratings


def test_recommendations_are_grouped_by_user_in_rank_order(spark, tmp_path):
    expected = [
        (user, rank, 100 + rank % 4 * 10 + rank, 1 - rank / 7)
        for user in range(60)
        for rank in range(1, 11)
    ]
    reversed_df = create_local_df(
        spark,
        expected[::-1],
        "user_id bigint, position int, item_id bigint, score double",
    )
    with setting(spark, "spark.sql.adaptive.enabled", "false"), setting(
        spark, "spark.sql.files.maxRecordsPerFile", 7
    ):
        write_recommendations(reversed_df.repartition(5), str(tmp_path))
    files = [
        [line.split(",") for line in path.read_text().splitlines()]
        for path in tmp_path.glob("*.csv")
    ]
    user_groups = [
        list(group)
        for lines in files
        for _, group in groupby(lines, key=lambda fields: fields[0])
    ]
    assert len(files) > 1 and len(user_groups) == 60
    assert all(
        [float(score) for *_, score in group] == [score for *_, score in expected[:10]]
        for group in user_groups
    )
    with setting(spark, "spark.sql.files.maxPartitionBytes", 500):
        assert rows(read_recommendations(spark, str(tmp_path))) == expected


@pytest.mark.parametrize("target", ["", "letter.txt"])
def test_rejects_path_with_unrelated_content(spark, tmp_path, target):
    write_lines(tmp_path / "letter.txt", ["keep me"])
    with pytest.raises(FileExistsError):
        write_preferences(make_ratings_df(spark, [(1, 2, 3.0)]), str(tmp_path / target))
    assert (tmp_path / "letter.txt").read_text() == "keep me"


@pytest.mark.parametrize("name", ["input", "input[1]"])
def test_does_not_overwrite_csv_output_of_another_job(spark, tmp_path, name):
    ratings = make_ratings_df(spark, [(1, 2, 3.0)])
    path = tmp_path / name
    ratings.write.csv(str(path))
    files = sorted(path.iterdir())
    with pytest.raises(FileExistsError):
        write_preferences(ratings, str(path))
    assert sorted(path.iterdir()) == files


def test_does_not_overwrite_export_with_extra_file(spark, tmp_path):
    ratings = make_ratings_df(spark, [(1, 2, 3.0)])
    write_preferences(ratings, str(tmp_path))
    write_lines(tmp_path / "letter.txt", ["keep me"])
    with pytest.raises(FileExistsError):
        write_preferences(ratings, str(tmp_path))


@pytest.mark.parametrize("exported_before", [False, True])
def test_does_not_overwrite_uncommitted_output_of_another_job(
    spark, tmp_path, exported_before
):
    ratings = make_ratings_df(spark, [(1, 2, 3.0)])
    path = tmp_path / "out"
    if exported_before:
        write_preferences(ratings, str(path))
    (path / "_temporary/0").mkdir(parents=True)
    with pytest.raises(FileExistsError):
        write_preferences(ratings, str(path))
    assert (path / "_temporary/0").exists()


def test_failed_write_preserves_previous_export(spark, tmp_path):
    path = str(tmp_path / "out")
    write_preferences(make_ratings_df(spark, [(1, 2, 3.0)]), path)
    with pytest.raises(Exception, match="made-up failure"):
        write_preferences(make_failing_df(make_ratings_df(spark, [(4, 5, 6.0)])), path)
    assert rows(read_preferences(spark, path)) == [(1, 2, 3.0)]
