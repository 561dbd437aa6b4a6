"""Test the directory listing helpers."""

from storetide.sources.folders import iter_child_names, contains_parquet


def test_child_names_are_sorted_descending_regardless_of_creation_order(
    spark, tmp_path
):
    for number in range(30):
        (tmp_path / f"{number * 7 % 30:02}").mkdir()
    assert list(iter_child_names(spark, str(tmp_path))) == [
        f"{number:02}" for number in reversed(range(30))
    ]
    assert list(iter_child_names(spark, str(tmp_path), "*5")) == ["25", "15", "05"]


def test_missing_directory_is_treated_as_empty(spark, tmp_path):
    assert list(iter_child_names(spark, f"{tmp_path}/missing")) == []
    assert not contains_parquet(spark, f"{tmp_path}/missing")
