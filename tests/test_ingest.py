"""Feed ingestion, crawler JSON lines and the streaming jobs.

The feed checks compare Spark's parse with a plain ElementTree reading of the
same bodies; the stream checks stop and restart queries on split input.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET

import pytest
from blogsift.plans import ingest as jobs
from blogsift.streaming import repeat_counts as rc

from conftest import assert_same_rows, data_dir, duck

ATOM = "{http://www.w3.org/2005/Atom}"


def _etree_entries(rows):
    out = {}
    for r in rows:
        if r.status != 200 or r.body is None:
            continue
        try:
            root = ET.fromstring(r.body.encode("utf-8"))
        except ET.ParseError:
            continue
        for i, e in enumerate(root.findall(f"{ATOM}entry"), start=1):
            out[(r.fetch_id, i)] = e
    return out


def _text(e, path):
    node = e.find(path)
    if node is None:
        return None
    return node.text or ""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_comment_feed_ingest_matches_elementtree(spark, scratch_dir, scale):
    d = data_dir(scale)
    got = {(r.fetch_id, r.entry_pos): r for r in jobs.ingest_comment_feeds(spark, d, scratch_dir + "/c").collect()}
    want = _etree_entries(spark.read.parquet(d + "/comment_feeds.parquet").collect())
    assert set(got) == set(want)
    for k, e in want.items():
        r = got[k]
        assert r.comment_content == _text(e, f"{ATOM}content")
        assert r.published_date == _text(e, f"{ATOM}published")
        assert r.author == _text(e, f"{ATOM}author/{ATOM}name")
        eid = _text(e, f"{ATOM}id")
        assert r.comment_id == (int(eid.split(".post-")[1]) if eid and ".post-" in eid else None)


def _parses(body):
    try:
        ET.fromstring(body.encode("utf-8"))
        return True
    except ET.ParseError:
        return False


def _split_source(spark, src_table, target, parts):
    df = spark.read.parquet(src_table)
    ids = [r.fetch_id for r in df.select("fetch_id").orderBy("fetched_at", "fetch_id").collect()]
    step = max(1, len(ids) // parts)
    chunks = [ids[i:i + step] for i in range(0, len(ids), step)]
    return df, chunks


def test_stream_repeat_counts_equal_batch_counts(spark, scratch_dir):
    d = data_dir("sf0.01")
    comments = spark.read.parquet(d + "/blog_comments.parquet")
    src, out = scratch_dir + "/src", scratch_dir + "/out"
    parts = comments.randomSplit([1.0, 1.0, 1.0], seed=3)
    for i, p in enumerate(parts):
        p.coalesce(1).write.parquet(f"{src}/part{i}")
        rc.run_repeat_counts(spark, src + "/*", out, max_files_per_trigger=1)
    got = sorted(map(tuple, rc.current_counts(spark, out).collect()), key=str)
    want = comments.filter("comment_content is not null").groupBy("comment_content", "author").count()
    assert got == sorted(map(tuple, want.collect()), key=str)
    job = jobs.stream_comment_repeat_counts(spark, d, scratch_dir + "/job")
    assert sorted(map(tuple, job.collect()), key=str) == got


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_line_jobs_match_sql(spark, scratch_dir, scale):
    d, con = data_dir(scale), duck(scale)
    assert_same_rows(jobs.load_comment_lines(spark, d), con, jobs.LOAD_COMMENT_LINES_SQL)
    assert_same_rows(jobs.quarantine_comment_lines(spark, d, scratch_dir + "/q"), con, jobs.QUARANTINE_COMMENT_LINES_SQL)
    assert_same_rows(jobs.json_array_files_to_lines(spark, d, scratch_dir + "/j"), con, jobs.JSON_ARRAY_FILES_TO_LINES_SQL)


def test_end_to_end_feed_jobs(spark, scratch_dir):
    d = data_dir("sf0.01")
    scored = jobs.feed_comment_spam_scores(spark, d, scratch_dir + "/s").collect()
    assert scored and all(0.0 <= r.spam_factor <= 1.0 for r in scored)
    assert all(r.label == 1 for r in scored if r.spam)
    nearest = jobs.feed_post_nearest(spark, d, scratch_dir + "/n").collect()
    ids = [r.post_id for r in nearest]
    assert len(ids) == len(set(ids)) > 0
    assert all(r.nearest_post_id != r.post_id for r in nearest)
