"""Seed URL tables and JSON document/line round trips."""

from __future__ import annotations

import json
import os

import pytest
from blogsift.sources.seeds import seed_urls


def test_seed_urls_half_open_range(spark):
    rows = seed_urls(spark, "https://www.blogs.example/feeds/{}/posts/default?max-results=4000", 7, 10).collect()
    assert [r.seed_id for r in rows] == [7, 8, 9]
    assert rows[0].url == "https://www.blogs.example/feeds/7/posts/default?max-results=4000"
