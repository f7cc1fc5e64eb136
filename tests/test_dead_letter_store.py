"""The dead-letter store while lines are recovered and the stream goes on."""

from collections import Counter

import pytest

from quayside.session import scratch
from quayside.streaming import telemetry as st

# Lines made up for the test: good, in the old layout, and damaged.
GOOD = '{{"vehicle_id": "TRUCK-{0}", "timestamp": "2024-03-01 00:00:00", "latitude": 6.1, "longitude": 0, "speed": 1}}'
OLD = '{{"vehicle_id": "TRUCK-{0}", "timestamp": "2024-03-01T00:00:00Z", "lat": 6.1, "long": 0, "speed": 1}}'


class Feed:
    """A telemetry stream whose lines are split into points and dead letters."""

    def __init__(self, spark):
        self.spark, self.root = spark, scratch(spark, "dead_letter_store")
        self.dead, self.good = f"{self.root}/dead", f"{self.root}/good"

    def send(self, *lines):
        rows = self.spark.createDataFrame([(line,) for line in lines], "line string")
        rows.selectExpr("line", "timestamp'2024-03-01 01:00:00' AS received_ts").write.mode("append").parquet(f"{self.root}/in")
        stream = self.spark.readStream.schema("line string, received_ts timestamp").parquet(f"{self.root}/in")
        st.write_dead_letter_batches(stream, self.good, self.dead, f"{self.root}/checkpoint")

    def points(self):
        return Counter(r["vehicle_id"] for r in st.read_points(self.spark, self.good).collect())

    def letters(self):
        return Counter(r["line"] for r in st.read_dead_letters(self.spark, self.dead).collect())


@pytest.fixture
def feed(spark):
    return Feed(spark)


def test_each_line_is_recovered_once_while_the_stream_goes_on(spark, feed):
    feed.send(GOOD.format(1), OLD.format(2), OLD.format(2), "junk", "junk")
    recovered, remaining = st.reprocess_dead_letters(spark, feed.dead, feed.good)
    assert recovered.count() == 2 and remaining.count() == 2
    assert feed.points() == {"TRUCK-1": 1, "TRUCK-2": 2} and feed.letters() == {"junk": 2}
    feed.send(OLD.format(3), "more junk")
    assert feed.letters() == {"junk": 2, OLD.format(3): 1, "more junk": 1}
    for _ in range(2):
        st.reprocess_dead_letters(spark, feed.dead, feed.good)
        assert feed.points() == {"TRUCK-1": 1, "TRUCK-2": 2, "TRUCK-3": 1}
        assert feed.letters() == {"junk": 2, "more junk": 1}


@pytest.mark.parametrize("writes", [0, 1])
def test_a_run_that_stopped_is_finished_with_the_lines_it_had(spark, feed, writes):
    feed.send(OLD.format(1), "junk")
    rewrite = st.begin_rewrite(spark, feed.dead)
    if writes:
        st.append_recovered(spark, rewrite, feed.good)
    feed.send(OLD.format(2))
    st.reprocess_dead_letters(spark, feed.dead, feed.good)
    assert feed.points() == {"TRUCK-1": 1} and feed.letters() == {"junk": 1, OLD.format(2): 1}
    st.reprocess_dead_letters(spark, feed.dead, feed.good)
    assert feed.points() == {"TRUCK-1": 1, "TRUCK-2": 1} and feed.letters() == {"junk": 1}


def test_an_empty_store_can_be_reprocessed(spark, feed):
    feed.send(GOOD.format(1))
    recovered, remaining = st.reprocess_dead_letters(spark, feed.dead, feed.good)
    assert recovered.isEmpty() and remaining.isEmpty() and feed.points() == {"TRUCK-1": 1}
