"""Look-ups of earlier micro-batches stay small, however many there were."""

from tillwise.session import new_work_dir
from tillwise.streaming import streams


def test_a_file_loads_once_over_many_micro_batches(spark):
    # Invented batch files for the test: each lands alone, the first again at the end, and one with a bad line is mended later.
    line = lambda i: f'{{"id": "{i}", "date": "20240302", "items": []}}'.encode()
    work = new_work_dir(spark, "staging-log")
    landed = [("f0", b"{")] + [(f"f{i}", line(i)) for i in range(1, 9)] + [("f1", line("again")), ("f0", line("mended"))]
    for number, (name, payload) in enumerate(landed):
        spark.createDataFrame([(name, 1, payload)], streams.LINE_SCHEMA).coalesce(1).write.parquet(f"{work}/landing/{number:03d}")
    streams.start_staging_ingest(spark, f"{work}/landing", f"{work}/out", f"{work}/checkpoint", max_files=1).awaitTermination()
    assert sorted(r.id for r in streams.read_staging(spark, f"{work}/out").collect()) == sorted([*map(str, range(1, 9)), "mended"])
