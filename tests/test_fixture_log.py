"""The whole counting chain on eleven hand-built click lines with known answers."""

from __future__ import annotations

from spark_helpers import spark_rows

from clicktally.operators.cells import event_cells, ingest_count
from clicktally.operators.counts import dashboard_snapshot, exposure_total, period_counts, top_topics, topic_counts
from clicktally.operators.parse import parse_log

# Repeats, a bare topic, case twins, CJK, brackets inside the topic, the empty
# topic, stray trailing commas, a lost url, a comma inside the topic, and the
# empty line every rolled file starts with.
LINES = [
    "00:00:01,u1,[rain],1,1,example.com/a",
    "00:00:01,u1,[rain],1,1,example.com/a",
    "00:00:01,u2,rain,2,1,example.com/b",
    "00:00:02,u3,[Rain],1,1,example.com/c",
    "00:00:02,u3,[天气],1,2,example.com/d",
    "00:00:03,u4,[it's [new]],1,1,example.com/e",
    "00:00:03,u5,,1,1,example.com/f",
    "00:00:01,u6,[rain],1,1,example.com/g,,",
    "00:00:04,u7,[rain],1,1,",
    "00:00:04,u8,[rain,snow],1,1,example.com/h",
    "",
]


def test_counts_rankings_totals_cells_and_ingest(spark):
    lines = spark.createDataFrame(list(enumerate(LINES)), "line_id BIGINT, value STRING")
    log = parse_log(lines, keep=[])
    topics = topic_counts(log)
    assert [tuple(r) for r in top_topics(topics, 10).collect()] == [
        ("rain", 4), ("", 1), ("Rain", 1), ("it's new", 1), ("天气", 1)
    ]
    assert dict(spark_rows(period_counts(log))) == {"00:00:01": 4, "00:00:02": 2, "00:00:03": 2}
    assert spark_rows(exposure_total(topics)) == [(8, 5)]
    assert event_cells(lines).count() == 48
    assert spark_rows(ingest_count(lines)) == [("incRow", "log", "iCol", 11)]
    payload = dashboard_snapshot(topics, period_counts(log), n=2).first()
    assert payload["name"] == ["rain", ""] and payload["newscount"] == [4, 1] and payload["newssum"] == 8
    assert payload["logtime"] == ["00:00:01", "00:00:02"] and payload["periodcount"] == [4, 2]
