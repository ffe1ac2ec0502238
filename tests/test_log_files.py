"""Following a folder of log files. All lines are made up for the tests."""

from clickstream.streaming import jobs
from clickstream.streaming.replay import new_run_folder


def expected(name, text):
    lines = text.split("\n")
    return [(name, i, line.removesuffix("\r")) for i, line in enumerate(lines[:-1] if lines[-1] == "" else lines, 1)]


def test_every_line_of_every_file_comes_once(spark, tmp_path):
    logs, run = tmp_path / "logs", new_run_folder(spark, "lines-test")
    logs.mkdir()
    texts = {
        "a.log": "first\n\n\tsecond \r\nlone\rreturn\r\r\nlast without an end",
        "b.log": "".join(f"line {i} é \n" for i in range(3000)),
        "c.log": "\n",
    }
    block = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000b")
    try:
        seen = []
        for name, text in texts.items():
            (logs / name).write_bytes(text.encode())
            seen += expected(name, text)
            for _ in range(2):
                found = jobs.followed_log_lines(spark, str(logs), run)
                assert sorted(map(tuple, found.collect())) == sorted(seen)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", block)
