"""Text files read from disk (all content is made up for the test)."""

import gzip
import os

import pytest

from cohortlab.sources.text_files import matrix_cells, numbered_lines, text_table


@pytest.fixture
def read(spark, tmp_path):
    def write(name, df):
        df.write.parquet(str(tmp_path / "work" / name))
        return spark.read.parquet(str(tmp_path / "work" / name))

    return lambda path, name="t", comment=None: numbered_lines(spark, str(path), write, name, comment)


def test_matrix_with_many_columns_in_several_byte_ranges(spark, tmp_path, read):
    columns, rows = 21_000, 6
    with open(tmp_path / "wide.tsv", "w") as f:
        f.write("\t".join(["id", *(f"s{i % 20_999}" for i in range(columns))]) + "\n")
        for r in range(rows):
            f.write("\t".join([f"f{r}", *("" if i == r else str(r * columns + i) for i in range(columns))]) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200000")
    try:
        lines = read(tmp_path / "wide.tsv")
        assert [r.line_no for r in lines.orderBy("line_no").collect()] == list(range(rows + 1))
        cells = matrix_cells(lines, 1)
        wrong = cells.where("not (value <=> if(column_no = row_no, null, double(row_no * 21000 + column_no)))").count()
        names = cells.where("column != concat('s', column_no % 20999) or annotations[0] != concat('f', row_no)").count()
        assert (cells.count(), wrong, names) == (rows * columns, 0, 0)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_table_with_quotes_comments_and_compression(tmp_path, read):
    text = '# made up\r\nkey\tnote\tage\tnote\r\n7\t"a\tb ""c"""\t4.5\tlast\r\n\r\n# between\r\n08\t\t\tx\r\n'
    with gzip.open(tmp_path / "t.txt.gz", "wt", newline="") as f:
        f.write(text)
    table = text_table(read(tmp_path / "t.txt.gz", comment="#"), numeric=True, text_columns=("key",))
    assert table.columns == ["line_no", "key", "note", "age"]
    assert [tuple(r)[1:] for r in table.orderBy("line_no").collect()] == [("7", 'a\tb "c"', 4.5), ("08", None, None)]


def test_parts_of_a_folder_follow_each_other(tmp_path, read):
    os.makedirs(tmp_path / "parts")
    for i, text in enumerate(["k\tv\nb\t1\n", "a\t2\n", "c\t3\n"]):
        (tmp_path / "parts" / f"part-{i}").write_text(text)
    rows = text_table(read(tmp_path / "parts")).orderBy("line_no").collect()
    assert [tuple(r) for r in rows] == [(1, "b", "1"), (2, "a", "2"), (3, "c", "3")]


def test_a_file_without_lines_has_no_table(tmp_path, read):
    (tmp_path / "empty").write_text("")
    with pytest.raises(ValueError):
        text_table(read(tmp_path / "empty"))


def test_cells_of_a_matrix_are_not_shuffled(spark):
    lines = spark.createDataFrame([(0, "id\ts1\ts2"), (1, "f\t1\t2")], "line_no long, line string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the tables were too large to send by themselves
    try:
        cells = matrix_cells(lines, 1)
        assert "hashpartitioning" not in cells._jdf.queryExecution().executedPlan().toString()
        assert sorted((r.column, r.value) for r in cells.collect()) == [("s1", 1.0), ("s2", 2.0)]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
