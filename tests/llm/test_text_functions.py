"""The functions that work on one text or one group at a time."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from claimlake.llm import bpe, html_text, language, minhash, packing, simhash
from claimlake.llm.words import word_blocks
from tests.llm import expected


@pytest.fixture(scope="module")
def codec():
    with open(bpe.default_tokenizer(), encoding="utf-8") as file:
        return bpe.BytePairCodec(file.read())


def test_ids_equal_those_of_the_tokenizer_library(codec):
    library = Tokenizer.from_file(bpe.default_tokenizer())
    rng = random.Random(1)
    tokens = list(codec.text_of.values())
    texts = ["", " ", "a  <|endoftext|> b", "<|endoftext|>" * 2, "\x1c\x85  x", "it's 12½ ²", "é漢字🙂" * 50, "=" * 5000, "ab" * 3000]
    texts += ["".join(rng.choice("abcdeinrst'S 0\n\t.é") for _ in range(rng.randint(1, 60))) for _ in range(3000)]
    texts += ["".join(rng.choices(tokens, k=6)).encode("latin-1").decode("utf-8", "ignore") for _ in range(3000)]
    for text, known in zip(texts, library.encode_batch(texts, add_special_tokens=False), strict=True):
        packed = codec.encode(text)
        assert np.frombuffer(packed, "<u4").tolist() == known.ids, text
        assert codec.decode(packed) == text


def test_long_texts_take_the_same_ids(codec, monkeypatch):
    text = "Some words, and 12 more.\n" * 40
    whole = codec.encode(text)
    monkeypatch.setattr(bpe, "LONG_TEXT", 10)
    assert codec.encode(text) == whole
    assert codec.decode(whole, block=7) == text


def test_best_fit_takes_the_fullest_row_with_room():
    rng = random.Random(4)
    for width in (1, 7, 64):
        lengths = [rng.randint(1, width) for _ in range(300)]
        rows = packing.best_fit_decreasing(lengths, width)
        room, want = [], []
        for item in sorted(range(len(lengths)), key=lambda k: -lengths[k]):
            fits = [r for r in range(len(room)) if room[r] >= lengths[item]]
            if not fits:
                room.append(width)
                want.append([])
                fits = [len(room) - 1]
            best = min(fits, key=lambda r: room[r])
            room[best] -= lengths[item]
            want[best].append(item)
        assert sorted(i for row in rows for i in row) == list(range(len(lengths)))
        assert all(sum(lengths[i] for i in row) <= width for row in rows)
        assert sorted(sum(lengths[i] for i in r) for r in rows) == sorted(sum(lengths[i] for i in r) for r in want)


def test_word_blocks_show_every_window_once():
    data = b"  a bb ccc\n dddd e f  g"
    for block in (1, 3, 8, 100):
        windows = [tuple(w[k : k + 3]) for w in word_blocks(data, 2, block) for k in range(len(w) - 2)]
        words = data.split()
        assert windows == [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    assert not list(word_blocks(b" \n", 2))


def test_linked_trees_find_all_components():
    rng = random.Random(5)
    values = set()
    for _ in range(20):
        centre = rng.getrandbits(64)
        for _ in range(20):
            values.add(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))))
    values = list(values)
    tree = simhash.LinkedTree(3)
    for v in values:
        tree.add(v)
    for i, a in enumerate(values):
        for j in range(i):
            if (a ^ values[j]).bit_count() <= 3:
                assert tree.component(i) == tree.component(j)
    found = {frozenset(pair) for pair in tree.links()}
    assert len(found) == len(values) - len({tree.component(k) for k in range(len(values))})


def test_simhash_counts_repeated_shingles():
    for text in ("", "A b", "one Two three", "a b c a b c a b c d", "É x É y"):
        assert simhash.fingerprint_of(text) == expected.simhash(text)


def test_likeness_follows_the_share_of_common_shingles():
    rng = random.Random(2)
    for n in (6, 40, 900):
        words = [str(rng.random()) for _ in range(n)]
        half = words[: n // 2] + [str(rng.random()) for _ in range(n - n // 2)]
        a, b = ({tuple(w[k : k + 5]) for k in range(n - 4)} for w in (words, half))
        got = minhash.likeness_of(minhash.fingerprint_of(" ".join(words)), minhash.fingerprint_of(" ".join(half)))
        assert abs(got - len(a & b) / len(a | b)) < 0.15
    assert minhash.likeness_of(minhash.fingerprint_of(""), minhash.fingerprint_of(" \n")) == 1
    assert minhash.likeness_of(minhash.fingerprint_of("a b c d"), minhash.fingerprint_of("a b c x")) < 0.15


def test_languages_are_told_apart_on_held_out_texts():
    made_up = {  # invented vocabularies that stand for four languages
        "en": "the and with this that which would through night house".split(),
        "de": "der und mit diese nicht welche würde durch nacht straße".split(),
        "es": "el y con esta que cual sería noche casa año".split(),
        "fr": "le et avec cette qui quelle serait nuit maison été".split(),
    }
    rng = random.Random(8)
    rows = [(" ".join(rng.choices(words, k=12)), name) for name, words in made_up.items() for _ in range(40)]
    model = language.LanguageModel.fit(*zip(*rows[::2], strict=True))
    names, scores = model.predict([t for t, _ in rows[1::2]] + ["", None, "12 % --"])
    assert names == [name for _, name in rows[1::2]] + ["und"] * 3
    assert all(0 <= s <= 1 for s in scores) and scores[-3:] == [0, 0, 0]
    alone = language.LanguageModel.fit(["abc"], ["xx"])
    assert alone.predict(["anything"]) == (["xx"], [1.0])
    assert language.LanguageModel.fit(["", "12"], ["en", "de"]) is None


PAGE = """<html><head><title>T</title><style>p{}</style></head><body><div class="site-header"><a href=/>Home</a> The paper.</div>
<div class="cookie-notice">We use cookies to make this site much better for you, and for us. Accept?</div><div id="wrap">
<div class="post-body"><h2>A headline</h2><p>First long paragraph about the matter at hand, with
many words in it, and a <a href=x>link</a> too.<p>Yes.</p><p>Another long paragraph follows, as articles tend to have
several.&nbsp;Really &lt;so&gt;.</p><div class="ad">Buy our things now, they are really very good things, friends.</div>
<form><label>Your mail</label></form></div><aside><p>Some long text in a side column which nobody wants to read here.</p></aside>
<section id="comments"><p>I think this is a very long reader comment and it should go away.</p></section></div>
<script>var a = "<p>no</p>"</script><footer>Imprint</footer></body></html>"""


def test_a_page_without_an_article_tag_gives_its_article():
    assert html_text.main_text(PAGE).split("\n\n") == [
        "A headline",
        "First long paragraph about the matter at hand, with many words in it, and a link too.",
        "Yes.",
        "Another long paragraph follows, as articles tend to have several. Really <so>.",
    ]


ARTICLE = "<h1>A headline</h1><p>First long paragraph about the matter at hand, with many words in it.</p><p>Another one follows it, as usual.</p>"
AROUND = "<nav><a href=/>Home</a></nav>{}<div class=share-bar>Share this with all of your good friends, if you like.</div><footer>Imprint</footer>"


@pytest.mark.parametrize(
    "page",
    [
        AROUND.format(f"<article class='post category-legal'>{ARTICLE}</article>"),
        AROUND.format(f"<article class='post comments-open'>{ARTICLE}</article>"),
        f"<div id='page' class='no-sidebar'>{AROUND.format(f'<div>{ARTICLE}</div>')}</div>",
        f"<form id='aspnetForm' action='x'>{AROUND.format(f'<div>{ARTICLE}</div>')}</form>",
    ],
)
def test_names_and_forms_around_an_article_do_not_hide_it(page):
    assert html_text.main_text(f"<html><body>{page}</body></html>").split("\n\n") == [
        "A headline",
        "First long paragraph about the matter at hand, with many words in it.",
        "Another one follows it, as usual.",
    ]


def test_comments_longer_than_the_article_go():
    comment = "<article class=comment-body><p>I think this is a long reader comment and it should go away.</p></article>"
    page = f"<article>{ARTICLE}</article><div id=comments>{comment * 9}</div>"
    assert "reader" not in html_text.main_text(page) and "Another one" in html_text.main_text(page)


def test_formulas_stay_in_their_paragraph():
    formula = "<math><semantics><mrow><mi>a</mi><mo>=</mo><mn>2</mn></mrow><annotation>a=2</annotation></semantics></math>"
    assert html_text.main_text(f"<article><p>We know that {formula} holds here.</p></article>") == "We know that a=2 holds here."


@pytest.mark.parametrize("page", ["", "<", "<p", "</div></div>", "<!-- x", "<table><tr><td>", "&#0;&bogus;", "<nav><p>Menu only</nav>"])
def test_broken_and_empty_pages_do_not_fail(page):
    assert isinstance(html_text.main_text(page), str)


def test_the_cut_is_the_cheapest_labelling():
    rng = random.Random(6)
    for _ in range(60):
        n = 6
        own = [(rng.randint(0, 9), rng.randint(0, 9)) for _ in range(n)]
        between = {(a, b): rng.randint(0, 6) for a in range(n) for b in range(a) if rng.random() < 0.5}
        network = html_text.Network(n + 2)
        for k, (content, rest) in enumerate(own):
            network.connect(0, k + 2, content, 0)
            network.connect(k + 2, 1, rest, 0)
        for (a, b), cost in between.items():
            network.connect(a + 2, b + 2, cost, cost)

        def price(labels):
            return sum(rest if kept else content for kept, (content, rest) in zip(labels, own, strict=True)) + sum(
                cost for (a, b), cost in between.items() if labels[a] != labels[b]
            )

        best = min(price([bool(m >> k & 1) for k in range(n)]) for m in range(1 << n))
        assert price(network.source_side()[2:]) == best


def test_the_tokenizer_folder_is_a_setting():
    assert bpe.default_tokenizer().startswith(os.environ["TOKENIZER_DIR"])
