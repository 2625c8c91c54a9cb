"""Language, importance resampling and fill-in-the-middle against plain restatements, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import PythonException

from plcgrid.llm import language
from plcgrid.llm.fill_in_middle import fill_in_middle, with_restored
from plcgrid.llm.resampling import BUCKETS, bucket_gains, gain_planes, gain_sums, importance_ranks, importance_sample

# "score", "rank", "n" and "output" clash with names the jobs use.
COLUMNS = "doc_id long, text string, lang string, score string, rank int, n int, output string, extra map<string,int>"


def _rows(spark, texts, langs=None):
    langs = langs or ["en"] * len(texts)
    return spark.createDataFrame([(i, t, lang, "a", 1, 2, "b", {"c": 3}) for i, (t, lang) in enumerate(zip(texts, langs))], COLUMNS)


def _draws(seed: int, doc_id) -> list[int]:
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]


# --- fill in the middle --------------------------------------------------------


def _plain_fill(text: str, h: list[int], percent: int, spm_percent: int) -> tuple:
    tokens = re.findall(r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+", text)
    n = len(tokens)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
    if h[3] % 100 < spm_percent:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def scraps():
    """Made-up texts of blanks, marks, halves of marks and characters of one to four bytes."""
    rng = random.Random(4)
    random_texts = ["".join(rng.choices("ab é\n\t<>PSM😀ß ", k=rng.randint(0, 60))) for _ in range(400)]
    return [None, "", " ", "a", " a \n", "a <P> b", "<", "<P", "P>", "<S>", "x " * 400_000, *random_texts, "same text", "same text"]


@pytest.mark.parametrize("percent, spm_percent, seed", [(50, 80, 42), (100, 50, 1), (0, 0, 1)])
def test_fill_in_middle_equals_a_plain_version_and_comes_back(spark, scraps, percent, spm_percent, seed):
    found = with_restored(fill_in_middle(_rows(spark, scraps), percent, spm_percent, seed)).collect()
    assert len(found) == len(scraps)
    for r in found:
        text = scraps[r.doc_id] or ""
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == _plain_fill(text, _draws(seed, r.doc_id), percent, spm_percent)
        assert r.restored == text


def test_fill_in_middle_of_no_rows_null_ids_and_broken_outputs(spark):
    assert fill_in_middle(_rows(spark, [])).count() == 0
    nulls = spark.createDataFrame([(None, "a b c"), (None, "a b c")], "doc_id long, text string")
    first, second = with_restored(fill_in_middle(nulls, 100)).collect()
    assert first == second and first.restored == "a b c"
    broken = spark.createDataFrame([("psm", "<P>a<S>b")], "form string, output string")
    with pytest.raises(PythonException, match="three marks"):
        with_restored(broken).collect()


# --- importance resampling -------------------------------------------------------


def _buckets(text: str | None, run: int) -> tuple[int, list[int]]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + k]) for k in range(1, run + 1) for i in range(len(words) - k + 1)]
    return len(words), [zlib.crc32(x.encode()) % BUCKETS for x in runs]


@pytest.mark.parametrize("run", [1, 3])
def test_importance_ranks_equal_a_plain_version(spark, run):
    rng = random.Random(8)
    words = ["Alpha", "beta", "été", "x1", "the", "of", "λ", "zeta", "10", "end"]
    say = lambda: rng.choice([" ", "-", "\n"]).join(rng.choices(words, range(1, 11), k=rng.randint(0, 90)))
    texts = [None, "", "--", *[say() for _ in range(300)], *["the same old words " * 9] * 40, "of " * 70_000]
    target = ["Beta x1 x1", None, "été λ beta"]
    found = sorted(importance_ranks(_rows(spark, texts), _rows(spark, target), percent=15, min_words=20, run=run, seed=5).collect())

    counted = [_buckets(t, run) for t in texts]
    s, t = Counter(b for _, x in counted for b in x), Counter(b for y in target for b in _buckets(y, run)[1])
    all_s, all_t = s.total() + BUCKETS, t.total() + BUCKETS
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t)))
    want = []
    for i, (_, buckets) in enumerate(counted):
        weight = sum(map(gain, buckets)) // len(buckets) if buckets else 0
        noise = math.floor(-1000 * math.log(-math.log((_draws(5, i)[0] + 0.5) / 2**32)))
        want.append((i, len(buckets), weight, weight + noise))
    able = sorted((x for x, (n, _) in zip(want, counted) if n >= 20), key=lambda x: (-x[3], x[0]))
    rank = {x[0]: k for k, x in enumerate(able[: 15 * len(able) // 100], 1)}
    assert [tuple(r) for r in found] == [(*x, rank.get(x[0])) for x in want]


def test_bit_planes_give_exact_sums():
    rng = np.random.default_rng(2)
    gains = rng.integers(-20_000, 20_000, 130)
    bucket, text = rng.integers(0, 130, 50_000), np.sort(rng.integers(0, 1100, 50_000))
    bucket[text == 7] = 3  # one word very often
    sums = gain_sums(bucket, text, 1100, gain_planes(gains), 130)
    assert (sums == np.bincount(text, gains[bucket], 1100).astype(np.int64)).all()
    assert (gain_sums(bucket, text, 1100, gain_planes(gains * 0), 130) == 0).all()


def test_importance_sample_of_short_and_empty_tables(spark):
    docs = _rows(spark, ["a b"] * 30 + ["word " * 20] * 20)
    drawn = importance_sample(docs, _rows(spark, []), percent=10)
    assert drawn.columns == docs.columns
    assert drawn.count() == 2 and drawn.where("doc_id < 30").count() == 0
    assert importance_ranks(_rows(spark, ["a"]), docs).first().rank is None
    assert importance_ranks(_rows(spark, []), docs).count() == 0
    assert (bucket_gains(np.zeros(5, int), np.zeros(5, int)) == 0).all()


# --- language --------------------------------------------------------------------

# Syllables of three invented languages; the last shares half of its syllables with the first.
SYLLABLES = {"aa": ["ka", "to", "ri", "mu", "se", "no"], "bb": ["schl", "üng", "eit", "orf", "ach"], "cc": ["ka", "to", "ri", "lla", "ño", "que"]}


def _speak(rng: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4))) for _ in range(words))


def test_held_out_texts_get_their_language(spark):
    rng = random.Random(6)
    langs = [rng.choice(list(SYLLABLES)) for _ in range(900)]
    texts = [_speak(rng, lang, rng.randint(8, 80)) for lang in langs]
    network = language.train(_rows(spark, [*texts[:600], None, "12 34", "ka to"], [*langs[:600], "aa", "aa", None]))
    assert network.languages == ["aa", "bb", "cc"]

    long = _speak(rng, "bb", 20_000)
    odd = [None, "", "123 !?", long, long.upper(), "x"]
    found = {r.doc_id: r for r in language.languages(_rows(spark, [*texts[600:], *odd]), network).collect()}
    right = sum(found[i].lang_pred == lang for i, lang in enumerate(langs[600:]))
    assert right >= 0.97 * 300
    assert all(0 <= r.score <= 1 for r in found.values())
    assert [found[300 + i].lang_pred for i in range(4)] == [language.UNKNOWN] * 3 + ["bb"]
    assert found[305].lang_pred in SYLLABLES


def test_a_network_without_labels_knows_no_language(spark):
    network = language.train(_rows(spark, ["text"], [None]))
    assert language.languages(_rows(spark, ["text"]), network).first().lang_pred == language.UNKNOWN
    assert language.languages(_rows(spark, []), network).count() == 0
