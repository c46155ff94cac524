import re
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from rowtide.llm.columns import find_matches, replace_spans, running_sums, window_hashes
from rowtide.llm.task_files import AtomicFileWriter, batch_by_size


def test_running_sums_for_varying_array_lengths(spark):
    arrays = [list(range(3, 3 + n)) for n in range(35)]
    df = spark.createDataFrame([(values,) for values in arrays], "numbers array<int>")
    actual = df.select(running_sums(F.col("numbers"))).collect()
    assert [row[0] for row in actual] == [list(accumulate(values)) for values in arrays]


@pytest.mark.parametrize("width", [1, 3, 8, 40])
def test_window_hashes_match_iff_windows_are_equal(spark, width):
    items = list("abcabcabcabcbacbaaaaaaaaaa")
    hashes = spark.range(1).select(window_hashes(F.lit(items), width)).first()[0]
    windows = [tuple(items[i : i + width]) for i in range(len(items) - width + 1)]
    assert [hashes.index(h) for h in hashes] == [
        windows.index(window) for window in windows
    ]


def test_matches_are_located_and_replaced_by_code_point(spark):
    texts = ["", "none", "12", "1 😀 22\n\ufeff333", "7\ufeffé 8 tail", "9 " * 20_000]
    text = F.col("text")
    matches = find_matches(text, F.lit(r"\d+"))
    spans = F.transform(
        matches, lambda match: match.withField("replacement", F.lit("<#>"))
    )
    df = spark.createDataFrame(zip(texts), "text string").withColumn("spans", spans)
    for row in df.withColumn("new", replace_spans(text, F.col("spans"))).collect():
        expected = [
            (*match.span(), match[0]) for match in re.finditer(r"\d+", row.text)
        ]
        assert [span[:3] for span in row.spans] == expected
        assert row.new == re.sub(r"\d+", "<#>", row.text)


def test_batch_ends_when_size_threshold_is_reached():
    batches = batch_by_size([2, 2, 9, 1, 3, 1], lambda size: size, 4)
    assert list(map(list, batches)) == [[2, 2], [9], [1, 3], [1]]


def test_task_retries_leave_one_output_file_and_no_temp_files(tmp_path):
    with pytest.raises(OSError), AtomicFileWriter(str(tmp_path), "part", ".bin") as out:
        out.write(b"half")
        raise OSError
    for _ in range(2):
        with AtomicFileWriter(str(tmp_path), "part", ".bin") as out:
            out.write(b"whole")
    assert [(path.name, path.read_bytes()) for path in tmp_path.iterdir()] == [
        (out.name, b"whole")
    ]
