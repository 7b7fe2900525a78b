from pyspark.sql import functions as F

from verdant.plans import logs
from verdant.session import run_folder


def test_batches_that_share_days_keep_all_rows(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.001/input_log.parquet")
    folder = run_folder(spark, "ingest-test")
    batches = [table.where(F.pmod(F.xxhash64("seq"), F.lit(2)) == i) for i in (0, 1)]
    for number, batch in [*enumerate(batches), (0, batches[0])]:
        log = logs.ingest_log(batch, folder, number, logs.INPUT_ORDER)
    rows = log.select("seq", "pos").orderBy("pos").collect()
    assert log.columns == [*table.columns, "pos"]
    assert [r.pos for r in rows] == list(range(1, table.distinct().count() + 1))
    assert [r.seq for r in rows] == sorted(r.seq for r in rows)


def test_an_empty_log(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.001/input_log.parquet").limit(0)
    assert logs.ingest_log(table, run_folder(spark, "ingest-test"), 0, logs.INPUT_ORDER).count() == 0
