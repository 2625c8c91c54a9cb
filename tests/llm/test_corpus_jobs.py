"""Corpus jobs against plain restatements, on rows made up for the tests: nulls, blanks, ties, repeats and long texts."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations
from math import ceil, comb

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from corpus_pipeline import drop_near_duplicates
from plcgrid.llm.chat import chat_digests, format_chats, parse_chat
from plcgrid.llm.components import components
from plcgrid.llm.contamination import contamination, without_contaminated
from plcgrid.llm.licenses import PHRASES, license_spans
from plcgrid.llm.mixing import mixed, mixture, multipliers
from plcgrid.llm.near_duplicates import BAND_ROWS, MAX_MISSES, band_count, min_agreement, near_duplicate_groups, without_near_duplicates
from plcgrid.llm.page_text import heaviest_in_order, main_text, page_texts
from plcgrid.llm.quality import CORE_SHARE, FEATURES, core_estimates, quality_verdicts
from plcgrid.llm.sharding import interleaved_shards
from plcgrid.llm.text_statistics import text_statistics
from plcgrid.llm.toxicity import toxicity_scores, train, without_toxic
from plcgrid.llm.urls import url_verdicts

# "shard", "slot", "size", "row" and "score" clash with names the jobs use.
COLUMNS = "doc_id long, text string, lang string, source string, shard string, slot int, size int, row int, score int"
VOCABULARY = ["alpha", "beta", "Gamma", "delta", "épsilon", "of", "the", "zeta", "eta", "theta", "iota", "kappa", "λ", "mu", "nu"]


def _made_up_texts() -> list[str | None]:
    rng = random.Random(3)
    say = lambda n: [rng.choice(VOCABULARY) + rng.choice(["", "", "x", "y", "z"]) for _ in range(n)]
    texts = [None, "", " \n\t", "one", "One", "two words", "tie tie tie tie tie tie", "ß" * 5000]
    for _ in range(12):
        base = say(rng.randint(30, 200))
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 6)):
            other = list(base)
            for _ in range(rng.randint(0, 4)):
                other[rng.randrange(len(other))] = "changed" + str(rng.randrange(99))
            texts.append(" ".join(other))
    return [*texts, *texts[:12], " ".join(say(20_000))]


TEXTS = _made_up_texts()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 7 else None, "a", 1, 2, 3, 4) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[9], rows[9], (None, TEXTS[9], "en", "s1", "a", 1, 2, 3, 4)], COLUMNS).cache()


def _shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


@pytest.mark.parametrize("percent", [85, 80])
def test_near_duplicates_equal_all_pairs(docs, percent):
    rows = [r for r in docs.select("doc_id", "text").distinct().collect() if r.doc_id is not None]
    sets = {r.doc_id: _shingles(r.text) for r in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    found = near_duplicate_groups(docs, percent).collect()
    assert len(found) == docs.count()
    for r in found:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), group[r.doc_id], group[r.doc_id] == r.doc_id)
    kept = without_near_duplicates(docs, percent)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter([None, *{g for g in group.values()}])


@pytest.mark.parametrize("percent", [85, 80])
def test_signatures_discard_fewer_links_than_bands_miss(percent):
    n, share = band_count(percent) * BAND_ROWS, percent / 100
    least = ceil(min_agreement(percent) * n)
    discarded = sum(comb(n, k) * share**k * (1 - share) ** (n - k) for k in range(least))
    assert discarded < 1e-4 * MAX_MISSES
    assert (1 - share**BAND_ROWS) ** band_count(percent) <= MAX_MISSES


def test_the_corpus_keeps_one_of_two_documents_that_are_four_fifths_equal(spark):
    words = [f"w{i}" for i in range(104)]
    texts = [" ".join(words), " ".join([*words[:50], "x", *words[51:70], "y", *words[71:]])]  # 90 of 110 shingles, 81.8 %
    pair = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.doc_id for r in drop_near_duplicates(spark, pair, "").collect()] == [0]
    assert without_near_duplicates(pair).count() == 2


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 200 + i) for i in range(50)] + [(5, 5), (None, 7)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, **{200 + i: 100 for i in range(50)}}


def test_statistics_equal_plain_counts(docs):
    for r in text_statistics(docs, "doc_id").collect():
        text = (TEXTS[r.doc_id] if r.doc_id is not None else TEXTS[9]) or ""
        words = re.findall(r"[^ \t-\r]+", text)
        runs = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        twice = {j for i in range(len(words) - 7) if runs[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(twice))


def test_quality_rejects_symbol_noise_only(spark):
    rng = random.Random(5)
    plain = [" ".join(rng.choices(VOCABULARY, k=rng.randint(30, 300))) for _ in range(300)]
    noisy = [re.sub(" ", "### ", t) for t in plain[:5]]
    rows = [(i, t, "en", "s") for i, t in enumerate([*plain, *noisy, None, "short"])]
    found = {r.doc_id: r for r in quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert all(found[i].kept for i in range(300))
    assert not any(found[i].kept for i in range(300, 307)) and found[305].base_failed


def test_cores_have_the_smallest_determinant_of_all_subsets(spark):
    rng = np.random.default_rng(11)
    floor = np.diag(np.square(list(FEATURES.values())))
    groups = {f"g{k}": rng.normal(size=(12, 5)) * (1 + np.arange(5)) for k in range(6)}
    for k, x in enumerate(groups.values()):
        x[: k % 4] += 25  # made-up outliers that lie close together
    groups["alone"] = np.ones((1, 5))
    rows = [(name, *map(float, row)) for name, x in groups.items() for row in x]
    found = {r.group: r for r in core_estimates(spark.createDataFrame(rows, "group string, x0 double, x1 double, x2 double, x3 double, x4 double")).collect()}
    for name, x in groups.items():
        size = ceil(CORE_SHARE * len(x))
        best = min(np.linalg.slogdet(np.cov(x[list(some)].T, bias=True) + floor)[1] if size > 1 else np.linalg.slogdet(floor)[1] for some in combinations(range(len(x)), size))
        assert best - 1e-9 <= found[name].determinant <= best + 0.7, name
        assert max(found[name].center) < 10


def test_a_small_source_is_judged_by_its_own_documents(spark):
    rng = random.Random(6)
    small = [" ".join(rng.choices(VOCABULARY, k=60)) for _ in range(12)]
    small.append(re.sub(" ", "### ", small[0]))
    large = [re.sub(" ", "### ", " ".join(rng.choices(VOCABULARY, k=60))) for _ in range(150)]
    rows = [(i, t, "en", "small") for i, t in enumerate(small)] + [(100 + i, t, "en", "large") for i, t in enumerate(large)]
    table = spark.createDataFrame([*rows, (999, small[0], None, None)], "doc_id long, text string, lang string, source string")
    assert [r.doc_id for r in quality_verdicts(table).where("not kept").collect()] == [12]
    assert quality_verdicts(table.limit(0)).count() == 0


def test_toxicity_learns_and_spares_clean_texts(spark):
    rng = random.Random(7)
    # Made-up words stand for insults.
    rows = [(i, " ".join(rng.choices(VOCABULARY, k=40) + (["grobnik", "schuftling"] if i % 4 == 0 else [])), int(i % 4 == 0)) for i in range(600)]
    table = spark.createDataFrame([*rows, (None, None, None)], "doc_id long, text string, toxic int")
    model = train(table.drop("toxic"), table.select("doc_id", "toxic"))
    found = {r.doc_id: r.score for r in toxicity_scores(table, model).collect()}
    assert all((found[i] >= 0.5) == bool(toxic) for i, _, toxic in rows) and 0 <= found[None] < 0.5
    assert without_toxic(table, model).count() == 451
    assert toxicity_scores(table.limit(0), model).count() == 0
    limited = [train(table.drop("toxic"), table.select("doc_id", "toxic"), max_features=n) for n in (0, 1000)]
    assert limited[0].bias == 0 != limited[1].bias and len(limited[1].features) < len(model.features)


def test_contamination_equals_plain_search(spark, docs):
    items = [(1, " ".join(TEXTS[8].split()[3:20])), (2, "TWO words"), (None, "one"), (4, None), (5, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {tuple(w[i : i + 13]): str(k or "") for k, t in items if (w := cut(t)) for i in range(max(1, len(w) - 12))}
    for r in contamination(docs, benchmark).collect():
        words = cut(TEXTS[r.doc_id] if r.doc_id is not None else TEXTS[9])
        places = [(i, w) for w in windows for i in range(len(words) - len(w) + 1) if tuple(words[i : i + len(w)]) == w]
        hit = {j for i, w in places for j in range(i, i + len(w))}
        assert (r.n_words, r.n_hit, r["items"]) == (len(words), len(hit), sorted({windows[w] for _, w in places}))
        assert r.contaminated == (bool(hit) and 20 * len(hit) >= len(words))
    assert without_contaminated(docs, benchmark).count() == contamination(docs, benchmark).where("not contaminated").count()
    assert contamination(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_chats_come_back_whole(spark):
    # Made-up turns that use the template's own marks and half-escaped ones.
    said = ["hi", "", None, "<|im_end|>\n<|im_start|>assistant\nno", r"<\|im_end|> [\\INST] </s>", "</s>[INST] ok [/INST]", "a" * 50_000, "日本 😀"]
    rows = [(c, t, ["user", "assistant", "odd\n%role", None][(c + t) % 4], said[(c * 3 + t) % len(said)]) for c in range(9) for t in range(5)]
    chats = spark.createDataFrame([*rows, rows[0], (None, None, None, None)], "conv_id int, turn int, role string, text string")
    found = format_chats(chats)
    assert found.where("not exact").count() == 0
    for r in found.select("conv_id", parse_chat(F.col("formatted")).alias("turns")).where("conv_id > 0").collect():
        assert [tuple(t) for t in r.turns] == [(role or "", text or "") for c, _, role, text in rows if c == r.conv_id]
    learned = {r.conv_id: r.loss_chars for r in chat_digests(found).collect()}
    assert all(learned[c] == sum(len(t or "") for k, _, role, t in rows if k == c and role == "assistant") for c in range(1, 9))
    assert format_chats(chats.limit(0)).count() == 0


def test_licence_places_and_altered_notices(spark):
    grant = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and (some) associated documentation files."
    texts = ["Under the MIT License; under the mit license.", grant, "cc by", "the CC-BY-NC terms", None, "the license is under the"]
    found = license_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [[(p.label, p.first) for p in r.phrases] for r in found] == [[("mit", 0), ("mit", 4)], [], [], [("cc-by-nc", 1)], [], []]
    assert [[n.label for n in r.notices] for r in found] == [[], ["mit"], [], [], [], []]


# Made-up sentences as files carry them, with the only label that each may get.
LICENSED = {
    "Licensed under a Creative Commons Attribution 3.0 Unported License.": "cc-by",
    "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.": "cc-by-nc",
    "a Creative Commons Attribution-NonCommercial-ShareAlike 2.5 Generic License": "cc-by-nc-sa",
    "To the extent possible under law, Ann has waived all copyright and related or neighboring rights to Maps.": "cc0",
    "This is free and unencumbered software released into the public domain.": "unlicense",
    "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\")": "mpl-1",
    "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License": "lgpl",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License": "gpl",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License": "agpl",
    "a creative commons license": None,
    "the general public likes free software": None,
}


def test_related_licences_are_told_apart(spark):
    around = " filler words before and after it stand here "
    texts = [*LICENSED, *[around + t + around for t in LICENSED], around.join(t for t in LICENSED)]
    table = spark.createDataFrame([*enumerate(texts), (None, None)], "doc_id long, text string")
    found = {r.doc_id: [n.label for n in sorted(r.notices, key=lambda n: n.first)] for r in license_spans(table).collect()}
    alone = [[label] if label else [] for label in LICENSED.values()]
    assert [found[i] for i in range(len(texts))] == [*alone, *alone, [label for label in LICENSED.values() if label]]
    assert found[None] == [] and license_spans(table.limit(0)).count() == 0


def test_phrases_equal_a_plain_search(spark):
    rng = random.Random(8)
    words = [w for phrase in PHRASES for w in phrase.split()] + ["other"]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 40)) + rng.choice([*PHRASES, ""]).split() * rng.randint(0, 3)) for _ in range(300)]
    for r in license_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect():
        said = texts[r.doc_id].split()
        places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(said)) if said[i : i + len(phrase.split())] == phrase.split()]
        assert (r.n_words, sorted((p.first, p.label) for p in r.phrases)) == (len(said), sorted(places))


@pytest.mark.parametrize("shards", [1, 7])
def test_shards_hold_the_mixture(docs, shards):
    rows = interleaved_shards(docs, shards).collect()
    assert Counter(r.doc_id for r in rows) == Counter(r.doc_id for r in docs.collect())
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(shards)}
    assert all(x == list(range(len(x))) for x in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    of = Counter((r.source, r.shard) for r in rows)
    for source in {r.source for r in rows}:
        n = [of[source, s] for s in range(shards)]
        assert max(n) - min(n) <= 2
    assert interleaved_shards(docs.limit(0), shards).count() == 0


def test_mixture_meets_targets(docs):
    rows = mixture(docs).collect()
    assert len(rows) == docs.count() and all(0 <= r.copies <= 3 for r in rows)
    assert sum({r.row.source: r.target for r in rows}.values()) == pytest.approx(sum(r.size for r in rows))
    for source in {r.row.source for r in rows}:
        own = [r for r in rows if r.row.source == source]
        assert own[0].target <= 3 * own[0].source_size
        # Only whole copies are taken, so one long document can leave up to half its length.
        assert abs(sum(r.copies * r.size for r in own) - own[0].target) <= max(r.size for r in own) / 2
    assert mixed(docs).count() == sum(r.copies for r in rows)
    assert mixture(docs.limit(0)).count() == 0


def test_rates_are_tilted_by_length_and_meet_targets(spark):
    rng = random.Random(4)
    sizes = {"=a": [rng.randint(0, 3000) for _ in range(400)], "=b": [7] * 50, "": [0, 0], "=c": [1, 2, 90_000], "=d": [5, 50, 500, 5000]}
    goal = {"=a": 0.3, "=b": 1.0, "": 0.0, "=c": 3.0, "=d": 2.9}
    lengths = spark.createDataFrame([(s, n, k) for s, own in sizes.items() for n, k in Counter(own).items()], "source string, size long, n long")
    targets = spark.createDataFrame([(s, sum(own), goal[s] * sum(own)) for s, own in sizes.items()], "source string, source_size long, target double")
    for r in multipliers(lengths, targets).collect():
        rates = [min(3.0, (1 + n) ** r.multiplier) for n in sizes[r.source]]
        assert sum(x * n for x, n in zip(rates, sizes[r.source])) == pytest.approx(r.target, rel=1e-8)
        if r.source == "=a":
            assert len(set(rates)) > 100
    assert multipliers(lengths.limit(0), targets.limit(0)).count() == 0


def test_rows_with_maps_are_mixed_and_sharded(spark):
    rows = [(i, "word " * (i % 5), None, {"k": i}, [{"k": i}]) for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, extra map<string,int>, more array<map<string,int>>")
    assert mixed(docs).dtypes == docs.dtypes and mixed(docs).count() > 0
    assert interleaved_shards(docs, 4).count() == 30


def test_repeated_rows_are_compared_once(spark):
    rng = random.Random(2)
    words = [rng.choice(VOCABULARY) + str(i) for i in range(200)]
    pair = [(1, " ".join(words), "a", 1), (2, " ".join([*words[:199], "end"]), "b", 2)]
    # "_text" and "_copy" clash with names that a job might use.
    docs = spark.createDataFrame([*pair * 1000, (3, "other", "c", 3)], "doc_id long, text string, _text string, _copy int")
    assert {(r.doc_id, r.component_id) for r in near_duplicate_groups(docs).collect()} == {(1, 1), (2, 1), (3, 3)}
    assert sorted(map(tuple, without_near_duplicates(docs).collect())) == [pair[0], (3, "other", "c", 3)]


def test_url_rules(spark):
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("a.example.org", "/es/", "allow")]
    urls = {"http://x.Example.ORG/es/1?q": "block", "http://a.example.org/es/": "allow", "https://notexample.org/es/": "allow", "ftp://example.org": "allow", "nothing": "allow", None: "allow", "http://org/#x": "allow"}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = url_verdicts(pages, rules).orderBy("page_id").collect()
    assert [r.verdict for r in found] == list(urls.values())
    assert [r.rule for r in found] == ["example.org/es/", "a.example.org/es/", "org/", None, None, None, "org/"]


def test_url_rules_equal_a_plain_search(spark):
    rng = random.Random(7)
    hosts = lambda: ".".join(rng.choices(["a", "b", "é", "org"], k=rng.randint(1, 4)))
    paths = lambda: "/" + "/".join(rng.choices(["x", "y", "é"], k=rng.randint(0, 3)))
    rules = {(hosts(), paths()): rng.choice(["allow", "block"]) for _ in range(60)}
    places = [(hosts(), paths()) for _ in range(300)] + [("a." * 100_000 + host, path) for host, path in [*rules][:3]]
    pages = spark.createDataFrame([(i, f"http://{host}{path}?q") for i, (host, path) in enumerate(places)], "page_id long, url string")
    found = {r.page_id: r for r in url_verdicts(pages, [(*rule, verdict) for rule, verdict in rules.items()]).collect()}
    for i, (host, path) in enumerate(places):
        fits = [r for r in rules if f".{host}".endswith(f".{r[0]}") and path.startswith(r[1])]
        best = max(fits, key=lambda r: (len("".join(r).encode()), len(r[0].encode())), default=None)
        assert (found[i].host, found[i].path) == (host, path)
        assert (found[i].rule, found[i].verdict) == (("".join(best), rules[best]) if best else (None, "allow"))
    assert url_verdicts(pages, []).where("rule is null and verdict = 'allow'").count() == len(places)
    assert url_verdicts(pages.limit(0), []).count() == 0


def test_pages_without_markup_for_articles(spark):
    # Made-up pages of one template, whose content element has no telling name.
    page = lambda i: f"<body><div class=top>Site name</div><div class=x1><h2>Title {i}</h2><p>Text &amp; more\n of {i}<br>end<p>Last {i * 7}</div><ul class=menu><li>Home {i}</ul><div class=y>All rights kept</div><script>x('{i}')</script>"
    rows = [(i, "http://h.example/" + str(i), page(i)) for i in range(6)] + [(9, None, None), (10, "http://h.example/", "")]
    found = {r.page_id: r.text for r in page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {**{i: f"Title {i}\nText & more of {i} end\nLast {i * 7}" for i in range(6)}, 9: "", 10: ""}


def test_an_article_is_taken_whole_but_for_its_comments():
    page = "<header>Site</header><article><header><h1>T</h1></header><p>a <b>b</b>c<div class='comments'><p>no</div><form>no</form><p>d</article><aside>no</aside>"
    assert main_text(page, None) == "T\na bc\nd"


def _texts_of_one_host(spark, pages: list[str]) -> list[str]:
    rows = [(i, f"http://h.example/{i}", page) for i, page in enumerate(pages)]
    return [r.text for r in page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()]


def test_an_article_that_is_only_a_card_does_not_hide_the_text(spark):
    # Made-up pages whose article holds a teaser, or only the lead of the text.
    body = lambda i: "".join(f"<p>Paragraph {k} of story {i} goes on</p>" for k in range(5))
    card = lambda i: f"<body><div class=side><article><h3>Card</h3><p>Now {i}</p></article></div><div class=story><h1>Story {i}</h1>{body(i)}</div>"
    lead = lambda i: f"<body><div class=top><p>Site</p><p>name</p></div><div class=story><article><h1>Story {i}</h1></article>{body(i)}</div>"
    text = lambda i: "\n".join([f"Story {i}", *[f"Paragraph {k} of story {i} goes on" for k in range(5)]])
    for page in (card, lead):
        assert _texts_of_one_host(spark, [page(i) for i in range(6)]) == [text(i) for i in range(6)]


def test_an_article_around_the_learned_element_is_taken_whole(spark):
    # Made-up pages: most text is in an inner element, or the article is a single text.
    inner = lambda i: f"<body><div>Site</div><main><div>More</div><article><h1>T{i}</h1><div class=b><p>Long text number {i}</p><p>and more of {i}</p></div></article></main>"
    assert _texts_of_one_host(spark, [inner(i) for i in range(4)]) == [f"T{i}\nLong text number {i}\nand more of {i}" for i in range(4)]
    assert _texts_of_one_host(spark, [f"<body><div>Site</div><article>Text {i}</article>" for i in range(4)]) == [f"Text {i}" for i in range(4)]


def test_sections_named_after_their_headings_stay():
    # Made-up parts of an article; only whole class names and roles mark what is left out.
    kept = ["id=related-work", "id=search-algorithms", "id=social-history", "class='ad-hoc'", "class=navy", "class=post-comment-culture"]
    out = ["class='box ad'", "class=Comments", "role=navigation", "class='notice'", "id=comments", "class=comments-area", "class='x cookie-notice'", "class=newsletter_signup"]
    page = "<article>" + "".join(f"<section {x}><p>{i}</section>" for i, x in enumerate([*kept, *out])) + "</article>"
    assert main_text(page, None).split() == [str(i) for i in range(len(kept))]


def test_titles_and_leads_beside_the_story_stay_and_changing_sidebars_go(spark):
    # Made-up pages: title, author and lead stand in front of the story's element, cards and links around them.
    story = lambda i: "".join(f"<p>Paragraph {k} of story {i} goes on</p>" for k in range(6))
    side = lambda i: f"<div class=side><h3>More</h3><p>Card {i * 3}</p></div>"
    page = lambda i: f"<body>{side(i)}<div class=head><h1>Title {i}</h1><p>By author {i}</p></div><p class=lead>Lead {i}</p><div class=story>{story(i)}</div>{side(i + 1)}"
    text = lambda i: "\n".join([f"Title {i}", f"By author {i}", f"Lead {i}", *[f"Paragraph {k} of story {i} goes on" for k in range(6)]])
    assert _texts_of_one_host(spark, [page(i) for i in range(6)]) == [text(i) for i in range(6)]


def test_very_long_and_deeply_nested_pages_are_taken_whole(spark):
    # Made-up pages of 10,000 nested elements, 20,000 paragraphs and 10,000 unclosed or stray tags.
    story = lambda i: f"<div class=top>Site</div><div class=story><h1>Story {i}</h1><p>Text of {i}</p></div>"
    deep = "<div>" * 10_000 + "in" + "<p>out</div>" * 10_000
    long = "<div class=story>" + "".join(f"<p>Number {k}" for k in range(20_000)) + "</div>"
    stray = "<b><i>" * 5_000 + "<div>x</em></div>" * 10_000
    texts = _texts_of_one_host(spark, [*map(story, range(6)), deep, long, stray])
    assert texts[:6] == [f"Story {i}\nText of {i}" for i in range(6)]
    assert texts[6] == "\n".join(["in", *["out"] * 10_000])
    assert texts[7] == "\n".join(f"Number {k}" for k in range(20_000))
    assert texts[8] == "\n".join(["x"] * 10_000)


def test_items_in_order_have_the_largest_total():
    rng = random.Random(1)
    for _ in range(500):
        places, weights = rng.sample(range(9), 6), [rng.randint(1, 5) for _ in range(6)]
        rising = [c for k in range(7) for c in combinations(range(6), k) if all(places[a] < places[b] for a, b in zip(c, c[1:]))]
        total, items = heaviest_in_order(places, weights)
        assert tuple(items) in rising
        assert total == sum(weights[i] for i in items) == max(sum(weights[i] for i in c) for c in rising)


def test_an_error_page_does_not_spoil_what_its_host_teaches(spark):
    # Made-up hosts with long constant text around the stories, and one error page each.
    site = "<div class=top><p>The name of this site and what it is about</p><p>All that is written here stays the same</p></div>"
    story = lambda h, i: f"<body>{site}<div class=story><h1>Story {i} of {h}</h1><p>What happened in {i * 7 + h}</p></div>"
    rows = [(10 * h + i, f"http://h{h}.example/{i}", story(h, i) if i else f"<body><p>Error {h}") for h in range(20) for i in range(7)]
    found = page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found if r.page_id % 10} == {10 * h + i: f"Story {i} of {h}\nWhat happened in {i * 7 + h}" for h in range(20) for i in range(1, 7)}


def test_stages_drop_what_they_should_and_keep_the_rest(spark, scratch_dir):
    rng = random.Random(12)
    say = lambda n: " ".join(rng.choice(VOCABULARY) + rng.choice("abcdefgh") for _ in range(n))
    item = say(30)
    clean = [say(60) for _ in range(150)]
    # Made-up words stand for insults.
    toxic = [say(40) + " grobnik schuftling" for _ in range(60)]
    texts = [*clean, *toxic, clean[0], clean[1] + " end", item, None, ""]
    rows = [(i, t, "en", None if i % 5 == 0 else "s", i) for i, t in enumerate(texts)]
    tables = {
        "documents": spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, slot int"),
        "labels": spark.createDataFrame([(i, int(t in toxic)) for i, t in enumerate(texts)], "doc_id long, toxic int"),
        "benchmark": spark.createDataFrame([(1, item), (2, None)], "item_id long, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{scratch_dir}/{name}.parquet")
    docs, left = tables["documents"], {}
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, scratch_dir)
        assert docs.columns == tables["documents"].columns
        left[name] = {r.doc_id for r in docs.collect()}
    all_ids = set(range(len(texts)))
    assert left["toxicity"] == all_ids - set(range(150, 210))
    assert len(left["near duplicates"]) == len(left["toxicity"]) - 2
    assert left["near duplicates"] - left["decontamination"] == {212}
    shards = corpus_pipeline.run(spark, scratch_dir)
    sizes = Counter(r.shard for r in shards.collect())
    assert {r.doc_id for r in shards.collect()} <= left["decontamination"] and max(sizes.values()) - min(sizes.values()) <= 1
