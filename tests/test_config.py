"""Keys of derived tables follow the files of an input, also inside a folder."""

from rankkit.config import input_signature


def test_signature_follows_files_inside_a_folder(spark, tmp_path):
    part = tmp_path / "ratings.parquet" / "day=1"
    part.mkdir(parents=True)
    (part / "rows").write_text("one")
    source = str(tmp_path / "ratings.parquet")
    before = input_signature(spark, source)
    assert input_signature(spark, source) == before
    (part / "rows").write_text("other")
    assert input_signature(spark, source) != before


def test_signature_of_a_file(spark, tmp_path):
    (tmp_path / "rows").write_text("one")
    assert str(tmp_path / "rows") in input_signature(spark, str(tmp_path / "rows"))
