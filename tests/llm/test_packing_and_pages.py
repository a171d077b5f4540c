"""Sequence packing and main text extraction."""

from __future__ import annotations

import os
import random
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from llm.invented_text import sentence
from tokenizers import Tokenizer

from blogsift.llm import main_text, packing


def test_plan_places_every_piece():
    draw = random.Random(1)
    histogram = {size: draw.randint(1, 4000) // size + 1 for size in draw.sample(range(1, 65), 40)}
    placed, sequences = Counter(), 0
    for times, column in packing.plan(histogram, 64):
        assert sum(size * n for size, n in column.items()) <= 64
        sequences += times
        placed.update({size: times * n for size, n in column.items()})
    assert placed == histogram
    assert sequences <= 1.02 * sum(size * n for size, n in histogram.items()) / 64 + 2


def test_packed_documents_round_trip(make_documents, scratch_dir, odd_rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    draw = random.Random(2)
    rows = odd_rows + [(100 + k, sentence(draw, draw.randint(0, 900)) + draw.choice(["", ".", " <|endoftext|> It's.,"])) for k in range(80)]
    tokenizer = Tokenizer.from_file(path)
    texts = [np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [1], "<u4") for _, t in rows]
    want = Counter(
        (doc_id, at, min(len(ids) - at, 2048), zlib.crc32(ids[at : at + 2048].tobytes()), len(ids))
        for (doc_id, _), ids in zip(rows, texts) for at in range(0, len(ids), 2048)
    )
    got = packing.pack(make_documents(rows), scratch_dir, path).collect()
    assert Counter(tuple(r[c] for c in ("doc_id", "start", "length", "ids_crc32", "doc_tokens")) for r in got) == want
    sequences = defaultdict(list)
    for r in got:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 2048
    assert len(sequences) <= 1.03 * sum(map(len, texts)) / 2048 + 2

def test_texts_are_copied_a_few_at_a_time(monkeypatch):
    """Most of a batch of 40 MB stays in Arrow's memory while its texts are encoded."""

    class NoIds:
        def encode(self, texts):
            return [b""] * len(texts)

    monkeypatch.setattr(packing, "_tokenizer", lambda path: NoIds())
    batch = pa.RecordBatch.from_pydict({"doc_id": range(400), "text": [b"word " * 20_000] * 400})
    tracemalloc.start()
    rows = sum(len(b) for b in packing._piece_rows("", 2048)([batch]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == 400 and peak < 10_000_000


def test_pack_an_empty_table(make_documents, scratch_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    assert packing.pack(make_documents([]), scratch_dir, path).count() == 0


PAGE = """<html><head><title>No</title><style>p{}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href=/a>Menu</a></li></ul></nav><div class="cookie-notice">We use cookies.</div>
<article><h1>A &amp; B</h1><p><b>First&nbsp;one<br>goes
 on.<p>Second <i>pa</i>rt.</p><div class="ads">Buy now!</div><p>Last.</p></article>
<section id="comments"><p>I like it a lot.</p></section><footer>&copy; 2020</footer>"""


def test_main_text(spark):
    model = main_text.train(main_text.example_pages())
    pages = [(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "<a" * 50_000), (5, "u", "<div>" * 5_000 + "x"), (1, "u", PAGE)]
    table = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, text string")
    got = [(r["page_id"], r["text"], r["n_chars"]) for r in main_text.extract(table, model).collect()]
    want = "A & B\n\nFirst one goes on.\n\nSecond part.\n\nLast."
    assert got[0] == got[5] == (1, want, len(want))
    assert got[1:4] == [(2, "", 0), (3, "", 0), (4, "", 0)]


def test_text_after_icons_and_custom_elements_stays():
    def texts(page):
        return [b.text for b in main_text.blocks_of(page)]

    for tag in ("svg-icon", "select-box", "object-view", "title-bar"):
        assert texts(f"<p>One.</p><{tag} name='x'></{tag}><p>Two.</p>") == ["One.", "Two."]
    for icon in ("<svg/>", '<svg class="x" />', "<svg\nlabel='a > b'/>", '<svg label="a/>b"><text>no</text></svg>', "<svg><path/></svg>"):
        assert texts(f"<p>One {icon}two.</p><p>Three.</p>") == ["One two.", "Three."]
    assert texts("<select><option>no</select><script/>no</script ><title>no</title>Yes") == ["Yes"]


def test_held_out_example_pages():
    model = main_text.train(main_text.example_pages())
    pages = main_text.example_pages(100, seed=11)
    right = sum(a == b for blocks, labels in pages for a, b in zip(model.decode(blocks), labels))
    assert right >= 0.98 * sum(len(labels) for _, labels in pages)


def test_articles_without_telling_names():
    """Plain pages made up for the test: the article is found by its text."""
    model = main_text.train(main_text.example_pages())
    draw = random.Random(12)
    paragraphs = [sentence(draw, n).capitalize() + "." for n in (60, 45, 80)]
    body = "".join(f"<p>{p}</p>" for p in paragraphs)
    title = "Some words on top"
    for page, want in (
        (f"<body>{body}</body>", paragraphs), (body, paragraphs),
        (f'<div class="hentry">{body}</div>', paragraphs),
        (f'<div class="c1"><h1>{title}</h1>{body}</div>', [title, *paragraphs]),
        (f'<nav><a href="/">Home</a></nav><div><h1>{title}</h1>{body}</div><footer>© 2020</footer>', [title, *paragraphs]),
        (f'<ul><li><a href="/">Home</a></li><li><a href="/a">About</a></li></ul><div id="x7">{body}</div>', paragraphs),
    ):
        blocks = main_text.blocks_of(page)
        assert [b.text for b, main in zip(blocks, model.decode(blocks)) if main] == want, page[:60]


def test_inline_elements_and_split_references():
    def texts(page):
        return [b.text for b in main_text.blocks_of(page)]

    assert texts("<p>One <ruby>a<rt>b</rt></ruby> <picture><img src=x></picture><label>two</label> <x-y>three</x-y>.</p>") == ["One ab two three."]
    assert texts("<p>&<b>copy</b> &amp;copy; &co<i>py;</i> &copy;</p>") == ["&copy &copy; &copy; ©"]
    (block,) = main_text.blocks_of('<p></p><cookie-bar class="notice">We use cookies</cookie-bar><p></p>')
    assert block.path == ("cookie-bar .notice",)
