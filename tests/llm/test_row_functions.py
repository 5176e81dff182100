"""Functions that run inside tasks, against brute force and round trips."""

from __future__ import annotations

import bisect
import os
import random
import re

import numpy as np
import xxhash
from tokenizers import Tokenizer

from quarry.llm import chat, language, packing, page_text, simhash, tokens

# Made up for these tests: pieces of text that tokenizers and templates may trip over.
PIECES = [
    "a", "b ", " ", "  ", "\n", " \n", "\t", "é", "12", ".", "!?", "'s", "don't", "\x1c", "\x85", "　", "漢字", "🙂",
    "\r\n", "\x00", "<|endoftext|>", "\\", "<", "[", "s>", "</s>", "<\\/s>", "[INST]", "[/INST]", "<|im_end|>",
    "<|im_start|>", "|im_end|>", "<<SYS>>", "<</SYS>>",
]


def odd_text(rng: random.Random, most: int) -> str:
    return "".join(rng.choice(PIECES) for _ in range(rng.randint(0, most)))


def test_encoder_gives_the_vocabularys_own_ids():
    folder = os.environ["TOKENIZER_DIR"]
    public = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    public.encode_special_tokens = True
    encode, rng = tokens.Encoder(folder, remembered=50), random.Random(1)
    for text in ["", " ", "plain words here"] + [odd_text(rng, 9) for _ in range(5000)]:
        assert np.frombuffer(encode(text), "<u4").tolist() == public.encode(text, add_special_tokens=False).ids


def test_escaping_is_reversible_and_leaves_no_control_string():
    rng = random.Random(2)
    for _ in range(5000):
        text, role = odd_text(rng, 8), odd_text(rng, 4)
        assert chat.unescape(chat.escape(text)) == text
        assert not any(mark in chat.escape(text) for mark in chat.CONTROL)
        assert chat.read_turns(chat.format_turn(role, text)[0] * 2) == [(role, text)] * 2


def test_windows_hold_every_turn_once_and_keep_the_budget():
    rng = random.Random(3)
    for _ in range(500):
        turns = [("system", "be brief")] * rng.randint(0, 1)
        turns += [(rng.choice(["user", "assistant", ""]), odd_text(rng, 20)) for _ in range(rng.randint(0, 12))]
        budget = rng.randint(40, 300)
        back, targets = [], []
        for text, loss, repeated, size in chat.windows(turns, len, budget, budget // 3):
            read = chat.read_turns(text)
            assert size == len(text) and (size <= budget or len(read) == repeated + 1)
            assert turns[0][0] != "system" or read[0] == turns[0]
            back += read[repeated:]
            targets += [chat.unescape(text[a:b]) for a, b in loss]
        assert back == turns
        assert targets == [text for role, text in turns if role == "assistant"]


def test_packing_plan_equals_best_fit_decreasing_one_by_one():
    rng = random.Random(4)
    for _ in range(100):
        capacity = rng.choice([1, 5, 16, 100, 1024])
        counts = {rng.randint(1, capacity): rng.randint(1, 40) for _ in range(rng.randint(1, 40))}
        held: dict[int, list[tuple[int, int]]] = {}
        for length, low, high, fit, first, base in packing.plan_packing(counts, capacity):
            for nth in range(high - low):
                held.setdefault(first + nth // fit, []).append((base + nth % fit * length, length))
        for pieces in held.values():
            at = 0
            for offset, length in sorted(pieces):
                assert offset == at
                at += length
            assert at <= capacity
        assert sum(len(p) for p in held.values()) == sum(counts.values())
        rooms: list[int] = []
        opened = 0
        for length in sorted(counts, reverse=True):
            for _ in range(counts[length]):
                i = bisect.bisect_left(rooms, length)
                if i == len(rooms):
                    opened, room = opened + 1, capacity
                else:
                    room = rooms.pop(i)
                bisect.insort(rooms, room - length)
        assert len(held) == opened


def plain_simhash(text: str, shingle: int) -> int:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if not words:
        return 0
    runs = [words[i : i + shingle] for i in range(len(words) - shingle + 1)] or [words]
    hashes = [xxhash.xxh64_intdigest(" ".join(r).encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_equals_counting_bit_by_bit():
    rng = random.Random(5)
    texts = ["", " \n", "One", "One two", "É È a B", " ".join(rng.choice("abcdefgh") for _ in range(900))]
    for text in texts + [odd_text(rng, 30) for _ in range(200)]:
        assert simhash.text_fingerprint(text, 3) % (1 << 64) == plain_simhash(text, 3)
    assert simhash.text_fingerprint(None, 3) == 0


def test_cross_parsing_takes_the_longest_match_each_time(monkeypatch):
    monkeypatch.setattr(language, "STRIDE", 32)  # most texts are parsed in pieces
    rng = random.Random(6)
    many = "".join(chr(0x4E00 + i) for i in range(400))  # more letters than a byte has values
    references = ["".join(rng.choice("ab c") for _ in range(200)), "".join(rng.choice("abd" + many) for _ in range(900)), ""]
    parser = language.CrossParser(references)
    texts = ["".join(rng.choice("abcd e" + many[:9]) for _ in range(rng.randint(0, 300))) for _ in range(40)]
    texts += [references[0] * 2, references[1], "ж" * 50]
    codes = [parser.encode(t) for t in texts]
    counts = parser.phrases(codes)
    for i, reference in enumerate(references):
        known = "".join(map(chr, parser.encode(reference)))
        for j, text in enumerate("".join(map(chr, c)) for c in codes):
            at = phrases = 0
            while at < len(text):
                end = at + 1
                while end < len(text) and text[at : end + 1] in known:
                    end += 1
                at, phrases = end, phrases + 1
            assert counts[i, j] == phrases


# Made up: a page with the parts that surround an article.
PAGE = """<html><head><title>T</title><style>p{}</style></head><body class="has-sidebar"><div class="site-header">
<h1>Site</h1><a href=/>Home</a></div><table><tr><td><a>One</a><td><a>Two</a></table><div id=content><h2>Title</h2>
<p>A first paragraph &amp; more,   long enough for anyone to read in a while, really.<p>Second<br>line <b>bo</b>ld.
<script>var t="</p>";</script><form>Sign up<input></form><p>End.</div><div class="reader comments"><p>I liked this
article a lot, and here is my very long comment about it, for everybody to read.</div><footer>&copy;</footer>"""


def test_page_text_without_its_surroundings():
    body = "Title\nA first paragraph & more, long enough for anyone to read in a while, really.\nSecond line bold.\nEnd."
    assert page_text.main_text(PAGE) == body
    marked = "<nav><a>x</a></nav><article><h1>T</h1><p>x<!-- c --><aside>no</aside><p>y &lt;b&gt;&#39;&nbsp;z</article><p>out"
    assert page_text.main_text(marked) == "T\nx\ny <b>' z"
    assert [page_text.main_text(x) for x in (None, "", "<p>", "plain", "<p>short")] == ["", "", "", "plain", "short"]


def test_page_text_beside_teasers_marked_as_articles():
    # Made up: the story lies in a <div>, and cards that lead to other pages are articles.
    story = ["Title of the story", "A paragraph of the story that is long enough to be read for a while. " * 3, "The end."]
    cards = "<article><h3><a>Other story</a></h3><p>Read it now</p></article>" * 2
    page = f"{cards}<div><h1>{story[0]}</h1><p>{story[1]}</p>{cards}<p>{story[2]}</p></div>"
    lines = page_text.main_text(page).split("\n")
    assert [x for x in lines if x not in ("Other story", "Read it now")] == [x.strip() for x in story]


def test_page_text_keeps_short_lines_and_text_in_a_form_around_the_page():
    # Made-up articles: short lines before the text and after an advert, and a form around everything.
    long = "A paragraph that is long enough to be read for quite a while, since it goes on and on."
    lines = ["Title", "By <a>Someone</a>", "1 May", "Rome", long, "The end."]
    advert = "<div class=ad><p>Buy<p>this<p>now</div>"
    links = "<ul><li><a>One</a><li><a>Two</a><li><a>Three</a></ul>"
    story = "".join(f"<p>{x}</p>" for x in lines[:-1]) + advert + f"<p>{lines[-1]}</p>"
    body = "\n".join(lines).replace("<a>", "").replace("</a>", "")
    search = "<form><p>Search this site</form>"
    assert page_text.main_text(f"<p>Site</p>{links}{search}{story}{links}") == body
    for whole in (story, f"<article>{story}</article>"):
        assert page_text.main_text(f"<form id=page>{links}{whole}{links}<button>Go</button></form>") == body


def test_names_of_elements_do_not_decide_alone():
    # Made-up pages: class names that sound like other parts of a page, around the article itself.
    long = "A paragraph that is long enough to be read for quite a while, since it goes on and on."
    story = f"<p>{long}</p><p>{long}</p>"
    for name in ("content-with-sidebar", "share-price-report"):
        assert page_text.main_text(f"<p>Site</p><div class={name}>{story}</div>") .endswith(f"{long}\n{long}")
    titled = f"<div class=entry><div class=entry-header><h1>Title</h1></div>{story}</div>"
    assert page_text.main_text(titled) == f"Title\n{long}\n{long}"


def test_comments_and_teasers_marked_as_articles_are_left_out():
    # Made-up page: comments inside the article and cards beside and inside it.
    long = "A paragraph that is long enough to be read for quite a while, since it goes on and on."
    comment = f"<article class=comment><p>I read this. {long}</p></article>"
    card = "<article><h3><a>Other story</a></h3><p>Read it now</p></article>"
    page = f"{card}<article><h1>Title</h1><p>{long}</p>{card}<p>The end.</p>{comment}</article>{card}"
    assert page_text.main_text(page) == f"Title\n{long}\nThe end."
