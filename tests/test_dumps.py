"""Dump parsing and writing: exact text round trips and readers."""

from rankkit.config import new_dir
from rankkit.sources import dumps


def test_factor_text_is_shortest_and_exact(spark):
    vecs = spark.createDataFrame(
        [("item", 7, [0.25, -1.5e-05, 0.1, 1e22, 123456789.0]), ("user", 9, [3.0])],
        "side string, id long, features array<double>",
    )
    lines = {r.side: r.line for r in dumps.factor_text(vecs).collect()}
    assert lines["item"] == "Row(id=7, features=[0.25, -1.5e-05, 0.1, 1e+22, 123456789.0])"
    target = new_dir(spark, "factor_text_test")
    dumps.write_factor_text(vecs, target)
    back = {(r.side, r.id): r.features for r in dumps.read_factor_text(spark, target).collect()}
    assert back == {("item", 7): [0.25, -1.5e-05, 0.1, 1e22, 123456789.0], ("user", 9): [3.0]}


def test_malformed_lines_are_skipped(spark):
    # made-up dump lines: good, cut off, blank, repeated, and an odd length
    lines = spark.createDataFrame(
        [
            ("item_factors/part-0", 1, "Row(id=1, features=[1.0, 2.0])"),
            ("item_factors/part-0", 2, "Row(id=2, features=[1.0, 2"),
            ("item_factors/part-0", 3, ""),
            ("item_factors/part-0", 4, "Row(id=1, features=[5.0, 6.0])"),
            ("item_factors/part-0", 5, "Row(id=3, features=[1.0, 2.0, 3.0])"),
            ("item_factors/part-0", 6, "Row(id=4, features=[1.5e-3, -2E+2])"),
        ],
        "source string, line_no long, line string",
    )
    got = {r.id: r.features for r in dumps.parse_factor_lines(lines).collect()}
    assert got == {1: [5.0, 6.0], 4: [0.0015, -200.0]}
    skipped = dumps.skipped_lines(lines, "factor").first().n_skipped
    assert skipped == 3


def test_rec_lines_keep_order(spark):
    lines = spark.createDataFrame(
        [
            ("predictions_200/part-0", 1, "Row(userId=5, movieId=[30, 10, 20])"),
            ("predictions_200/part-0", 2, "Row(userId=6, movieId=[])"),
            ("predictions_200/part-0", 3, "Row(userId=7, movieId=[1, 2"),
        ],
        "source string, line_no long, line string",
    )
    rows = sorted(tuple(r) for r in dumps.parse_rec_lines(lines).collect())
    assert rows == [(5, 1, 30), (5, 2, 10), (5, 3, 20)]


def test_predictions_csv_round_trip(spark):
    pairs = spark.createDataFrame([(1, [3, 1], [9, 8, 7]), (2, [], [5])], "user_id long, truth array<long>, predicted array<long>")
    path = dumps.write_predictions_csv(pairs, new_dir(spark, "pred_csv"))
    back = sorted(tuple(r) for r in dumps.read_predictions_csv(spark, path).collect())
    assert back == [(1, [3, 1], [9, 8, 7]), (2, [], [5])]


def test_csv_feed_reader(spark, tmp_path):
    from rankkit.sources.tables import read_csv_table

    # made-up rows in the service's CSV layout, with a quoted comma and quote
    (tmp_path / "r.csv").write_text("userId,movieId,rating,timestamp\n148,44191,4.0,1482550089\n2,3,,5\n")
    (tmp_path / "m.csv").write_text('movieId,title,genres\n1,"Harbor, The ""Big"" (1999)",Drama|Crime\n')
    ratings = read_csv_table(spark, str(tmp_path / "r.csv"), "ratings").collect()
    assert [tuple(r) for r in ratings] == [(148, 44191, 4.0, 1482550089), (2, 3, None, 5)]
    movies = read_csv_table(spark, str(tmp_path / "m.csv"), "movies").collect()
    assert movies[0].title == 'Harbor, The "Big" (1999)'


def test_very_long_lines_parse(spark):
    numbers = ", ".join(["0.5"] * 20_000)
    ids = ", ".join(map(str, range(20_000)))
    factor = spark.createDataFrame([("item_factors/a", 1, f"Row(id=1, features=[{numbers}])")], "source string, line_no long, line string")
    rec = spark.createDataFrame([("predictions_200/a", 1, f"Row(userId=1, movieId=[{ids}])")], "source string, line_no long, line string")
    assert len(dumps.parse_factor_lines(factor).first().features) == 20_000
    assert dumps.parse_rec_lines(rec).count() == 20_000
