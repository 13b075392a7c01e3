"""Corpus operators against plain readings of what they promise, on small and odd rows."""

from __future__ import annotations

from collections import Counter

import hashlib
import itertools
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from hotelpulse.llm import boilerplate, bpe, components, fingerprints, near_copies, quality_ranking, repeats, surrogates

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
# Made-up rows: nulls in every column, empty and repeated ones, and a very long word.
ODD = [(1, None, None, None, None), (None, "no id", "en", "a", 5), (2, "", "en", "a", 0), (2, "", "en", "a", 0), (3, "x" * 50_000, "en", "b", 50_000), (4, " \n\n ", None, "b", 4)]

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def words(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghij", k=draw.randint(2, 8))) for _ in range(n)]


@pytest.fixture(scope="module")
def odd_documents(spark):
    return spark.createDataFrame(ODD, DOCUMENTS)


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE))


def test_bpe_agrees_with_the_public_library(ranks):
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(3)
    signs = ["'", "s", "t", "re", "ve", "ll", "d", "é", "日", "1", "²", " ", "  ", "\n", "\t", " ", ".", "!", "'s", "🙂", "\x00", "\x1c", "S"]
    texts = ["", "'", " ", "a'", " 's", "''s", "ab" * 3000, *("".join(draw.choices(signs, k=draw.randrange(14))) for _ in range(5000))]
    pieces, vocabulary = bpe.Pieces(ranks), bpe.Vocabulary(ranks)
    for text, ids in zip(texts, bpe.encode_texts(texts, pieces)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text), repr(text)
        assert vocabulary.decode(ids, vocabulary.offsets(ids)) == text.encode()


def test_characters_have_the_classes_of_the_public_library(ranks):
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    pieces = bpe.Pieces(ranks)
    # Every character between a letter, a number, a symbol and spaces.
    every = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    for start in range(0, len(every), 50_000):
        text = "".join(f"a{c}1{c}!{c} {c}" for c in every[start : start + 50_000])
        assert np.frombuffer(bpe.encode_texts([text], pieces)[0], "<u4").tolist() == library.encode_ordinary(text)


def test_bpe_of_odd_rows(spark, odd_documents, ranks):
    got = bpe.token_digests(odd_documents, ranks).collect()
    assert len(got) == len(ODD)
    assert sorted(r.decoded_sha256 for r in got) == sorted(hashlib.sha256((t or "").encode()).hexdigest() for _, t, *_ in ODD)
    assert bpe.token_digests(odd_documents.limit(0), ranks).count() == 0


def test_fingerprints_find_edits(spark):
    text = " ".join(words(1, 400)) + "\n" + " ".join(words(2, 200))
    edited = text.replace(" ".join(words(1, 400)[100:104]), "something else")
    rows = [(1, text, edited), (2, text, text), (3, None, ""), (4, text, None), (5, " ".join(words(3, 300)), text)]
    got = {r.id: r for r in fingerprints.fingerprint_versions(spark.createDataFrame(rows, "id int, text string, new string"), "text", ["new"]).collect()}
    assert got[2].fingerprint == got[2].new_fingerprint == got[1].fingerprint != got[1].new_fingerprint
    assert got[2].new_likeness == got[3].new_likeness == 1 and got[4].new_likeness == 0 and got[5].new_likeness < 0.05
    assert 0.9 < got[1].new_likeness < 1 and len(got[1].new_edits) == 1
    span = text.encode()[got[1].new_edits[0].start : got[1].new_edits[0].stop].decode()
    assert " ".join(words(1, 400)[101:103]) in span and len(span) < 500


def test_near_copies_match_brute_force(spark):
    base = [words(i, 120) for i in range(12)]
    texts = []
    for i, own in enumerate(base):
        for j in range(i % 5 + 1):
            changed = list(own)
            for place in random.Random(i * 10 + j).sample(range(120), j):
                changed[place] = "new"
            texts.append(" ".join(changed))
    rows = [*enumerate(texts), (900, texts[3]), (901, None), (902, ""), (903, "two words"), (904, "two words"), (904, "two words")]
    got = {r.id: r for r in near_copies.near_copies(spark.createDataFrame(rows, "id long, text string")).collect()}
    runs = [{tuple(t.split()[i : i + 5]) for i in range(len(t.split()) - 4)} for t in texts]
    links = {i: 0 for i in range(len(texts))}
    for a, b in itertools.combinations(range(len(texts)), 2):
        if texts[a] != texts[b] and len(runs[a] & runs[b]) >= 0.8 * len(runs[a] | runs[b]):
            links[a] += 1
            links[b] += 1
            assert got[a].class_id == got[b].class_id
    assert {i: got[i].links for i in links} == links and sum(links.values()) > 10
    assert got[900].copy_of == 3 and got[902].copy_of == 901 and got[904].copy_of == 903 and got[904].links == 0


def test_one_of_each_keeps_the_columns(spark, odd_documents):
    docs = odd_documents.withColumn("id", F.lit("own")).withColumn("class_id", F.lit(1))
    got = near_copies.one_of_each(docs)
    assert got.columns == docs.columns
    assert sorted(str(r.text)[:5] for r in got.collect()) == ["None", "no id", "xxxxx"]  # blank texts are copies of the null one


def test_different_texts_of_one_id_all_stay(spark):
    rows = [(1, " ".join(words(i, 40))) for i in range(3)] + [(2, " ".join(words(0, 40)))]
    got = near_copies.one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.text for r in got} == {t for _, t in rows} and len(got) == 3


def test_blocks_of_a_large_group_meet(monkeypatch, spark):
    monkeypatch.setattr(near_copies, "BLOCK_TEXTS", 4)
    monkeypatch.setattr(near_copies, "BLOCK_SIGNATURES", 5)
    own = words(5, 200)
    rows = [(i, " ".join([*own[:i], "other", *own[i + 1 :]])) for i in range(0, 200, 12)]
    got = near_copies.near_copies(spark.createDataFrame(rows, "id long, text string")).collect()
    assert {r.links for r in got} == {len(rows) - 1} and {r.class_id for r in got} == {0}


def test_candidates_meet_across_a_crowd(spark):
    trees, depth = near_copies.TREES, near_copies.DEPTH
    ends = [[0] * (depth - 1) + [last] for last in (1, 9)]  # alike but for the last place of each tree
    rows = [(i, end * trees) for i, end in enumerate(ends)]
    for i in range(10 * trees):  # each shares one tree's prefix, and sorts between the two there
        own = [1000 * i + j + 10 for j in range(trees * depth)]
        at = i % trees * depth
        own[at : at + depth] = [0] * (depth - 1) + [5]
        rows.append((10 + i, own))
    got = near_copies._candidates(spark.createDataFrame(rows, "id long, signature array<int>")).collect()
    assert {(r.node, r.component) for r in got} == {(0, 0), (1, 0)}


def test_components_of_a_long_path(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (102, 101), (7, 7)]
    got = {r.node: r.component for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100, 102: 100}
    assert components.components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_repeated_passages_stay_once(spark):
    passage = ". ".join(" ".join(words(s, 12)).capitalize() for s in range(5)) + "."
    own = [" ".join(words(i, 40)) for i in range(50, 54)]
    rows = [(1, f"{own[0]} {passage} {own[1]}"), (2, f"{own[2]} {passage} {own[3]}"), (3, passage), (3, passage), (4, None), (5, ""), (6, "Short. Short. Short.")]
    got = repeats.document_repeats(spark.createDataFrame(rows, "doc_id long, text string").withColumn("id", F.lit(0))).collect()
    by = {r.doc_id: r for r in got}
    assert len(got) == len(rows) and by[1].text == rows[0][1] and by[6].text == rows[6][1] and by[4].text is None
    assert by[3].text == "" and by[2].text.startswith(own[2]) and by[2].text.endswith(own[3])
    gone = "".join(rows[1][1][s.start : s.stop] for s in by[2].removed)
    assert len(gone) > 0.9 * len(passage) and gone in rows[1][1]


def test_repeated_passages_go_without_punctuation(spark):
    passages = [" ".join(words(700 + i, 60)) for i in range(20)]
    rows = [(i + 100 * copy, " ".join([*words(800 + i + 100 * copy, 33), passage, *words(5000 + i + 100 * copy, 30)])) for copy in range(2) for i, passage in enumerate(passages)]
    got = {r.doc_id: r for r in repeats.document_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, passage in enumerate(passages):
        text = rows[20 + i][1]
        gone = "".join(text[s.start : s.stop] for s in got[100 + i].removed)
        assert got[i].text == rows[i][1] and gone.strip() in passage and len(gone.split()) >= 30


def test_boilerplate_goes_by_site(spark):
    rows = [(i, "a" if i < 20 else "b", f"menu\nline {i}\n" + ("rare" if i in (0, 25) else "")) for i in range(26)] + [(90, None, None), (91, None, "menu"), (92, "c", "")]
    pages = spark.createDataFrame(rows, "row long, site string, text string")
    got = {r.row: r for r in boilerplate.drop_boilerplate(pages).collect()}
    assert got[0].text == "line 0\nrare" and got[0].dropped == 1 and got[25].text == "line 25\nrare"
    assert got[91].text == "menu" and got[90].text is None and got[92].text == "" and len(got) == len(rows)
    assert boilerplate.drop_boilerplate(pages.limit(0)).count() == 0


def test_copies_of_a_page_are_no_boilerplate(spark):
    lines = [" ".join(words(i, 14)) for i in range(300, 312)]
    rows = [(i, "a", "\n".join(["menu", *(" ".join(words(1000 + 9 * i + j, 14)) for j in range(6))])) for i in range(80)]
    rows += [(100 + i, "a", "\n".join(["menu", *lines])) for i in range(20)]
    for i in range(20):  # near copies: a word of one line differs, or a short line is added
        edited = lines[i % 12].split()
        edited[i % 14] = f"new{i}"
        rows.append((200 + i, "a", "\n".join(["menu", *lines[: i % 12], " ".join(edited), *lines[i % 12 + 1 :], *[f"copy {i}"] * (i % 2)])))
    pages = spark.createDataFrame(rows, "row long, site string, text string")
    got = {r.row: r for r in boilerplate.drop_boilerplate(pages, near_copies=True).collect()}
    assert all(got[i].text == text.removeprefix("menu\n") and got[i].dropped == 1 for i, _, text in rows)
    exact = [r for r in rows if r[0] < 200]  # exact copies always count as one page
    got = {r.row: r for r in boilerplate.drop_boilerplate(pages.where("row < 200")).collect()}
    assert all(got[i].text == text.removeprefix("menu\n") and got[i].dropped == 1 for i, _, text in exact)


def test_boilerplate_matches_a_plain_count(spark):
    draw = np.random.default_rng(8)
    texts = ["\n".join(f"line {n}" for n in draw.zipf(1.4, draw.integers(0, 25))) for _ in range(300)]
    rows = [(i, "ab"[i % 3 % 2], text) for i, text in enumerate(texts)]
    got = {r.row: r for r in boilerplate.drop_boilerplate(spark.createDataFrame(rows, "row long, site string, text string"), ratio=0.1).collect()}
    for site in "ab":
        own = {text for _, s, text in rows if s == site}  # copies once
        counts = Counter(line for text in own for line in set(text.split("\n")) if line)
        common_lines = {line for line, n in counts.items() if n >= 5 and n > 0.1 * len(own)}
        assert common_lines
        for i, s, text in rows:
            if s == site:
                assert got[i].text == "\n".join(line for line in text.split("\n") if line not in common_lines)


def test_menus_go_from_pages_with_next_to_no_text(spark):
    menu = "\n".join(" ".join(words(i, 12)) for i in range(400, 430))
    rows = [(i, "a", f"{menu}\n{' '.join(words(2000 + i, 10))}") for i in range(40)]
    got = boilerplate.drop_boilerplate(spark.createDataFrame(rows, "row long, site string, text string")).collect()
    assert all(r.text == " ".join(words(2000 + r.row, 10)) for r in got)


def test_long_menus_go_from_pages_with_little_text(spark):
    menu = "\n".join(" ".join(words(i, 12)) for i in range(400, 430))
    rows = [(i, "a", f"{menu}\n{' '.join(words(2000 + i, 25))}") for i in range(40)]
    got = boilerplate.drop_boilerplate(spark.createDataFrame(rows, "row long, site string, text string")).collect()
    assert all(r.text == " ".join(words(2000 + r.row, 25)) for r in got)


def test_quality_ranking_on_held_out_documents(spark, sf001):
    from hotelpulse.llm import common

    docs, labels = common.documents(spark, sf001), common.labels(spark, sf001)
    got = quality_ranking.document_quality(docs, labels).join(labels, "doc_id").where("held_out").toPandas()
    assert (got["predicted"] == got["quality"]).mean() > 0.95
    assert got["score"].between(0, 1).all()


def test_quality_is_learnt_from_all_pairs(spark):
    draw = np.random.default_rng(5)
    size, good = len(quality_ranking.features("")), np.arange(300) % 3 > 0
    x = draw.normal(size=(300, size)) + 0.4 * good[:, None]
    model = quality_ranking.fit(spark.createDataFrame([(bool(g), v.tolist()) for g, v in zip(good, x)], "good boolean, features array<double>").repartition(3))
    scaled = np.clip((x - x.mean(0)) / x.std(0), -8, 8)
    difference = (scaled[good][:, None] - scaled[~good]).reshape(-1, size)  # every pair of a good and a bad one
    lost = 1 / (1 + np.exp(difference @ model.weights))
    assert np.abs(1e-3 * model.weights - lost @ difference / len(difference)).max() < 1e-4  # the loss is at its least
    sums = scaled @ model.weights
    errors = [(good & (sums < cut)).sum() + (~good & (sums >= cut)).sum() for cut in [*sums, np.inf]]
    assert (good != (model.scores(x) >= quality_ranking.ACCEPTED)).sum() == min(errors)


def test_quality_of_odd_rows(spark, odd_documents):
    labels = spark.createDataFrame([(3, 1), (2, None), (None, 0)], "doc_id long, quality int")
    assert quality_ranking.document_quality(odd_documents, labels).where("score between 0 and 1").count() == len(ODD)
    assert quality_ranking.document_quality(odd_documents, labels.limit(0)).count() == len(ODD)
    assert quality_ranking.accepted_documents(odd_documents.withColumn("score", F.lit(1)), labels).columns[-1] == "score"


def test_surrogates_keep_form_and_identity(spark):
    # Made-up people, numbers and addresses.
    rows = [(1, "Mrs. Anna Berg, anna.berg@corp.example or ANNA.BERG@CORP.EXAMPLE, call +1 (212) 555-0188."), (2, "Dr. Anna Berg: card 4000-1234-5678-9010, at 192.0.2.7"),
            (3, "card 4000 1234 5678 9010; version 4.0, in 1999"), (4, None), (5, ""), (6, "Nothing personal, 12 eggs."), (6, "Nothing personal, 12 eggs.")]
    got = {r.doc_id: r for r in surrogates.document_surrogates(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    first, second, third = (got[i].text for i in (1, 2, 3))
    assert not any(x in first + second + third for x in ("Anna", "Berg", "corp", "BERG", "555-0188", "1234", "192.0.2.7"))
    assert first.split()[1:3] == [second.split()[1], second.split()[2].replace(":", ",")] and first.split()[1] in surrogates.FIRST_NAMES["latin female"]
    assert first.split()[3].upper() == first.split()[5].rstrip(",") and "+1 (" in first
    assert second.split("card ")[1][:19].replace("-", " ") == third.split("card ")[1][:19] and third.endswith("; version 4.0, in 1999")
    assert got[4].text is None and got[5].text == "" and got[6].text == rows[5][1] and got[6].replaced == 0


def test_further_mentions_and_forms(spark):
    # Made-up people, numbers and addresses.
    forms = ["+33 1 23 45 67 89", "06 12 34 56 78", "020 7946 0958", "030 12345678", "DE89 3704 0044 0532 0130 00", "GB29NWBK60161331926819", "2001:db8:85a3::8a2e:370:7334", "2001:db8:0:1:2:3:4:5"]
    clean = "At 12:30:45 on 01/2024 or 2023-01-15, std::vector had 10 20 30 items; Anna said 1 000 000."
    rows = [(i, f"Reach me: {form}, please") for i, form in enumerate(forms)]
    rows += [(100, "Dr Anna Weber called. Anna Weber said yes, and Weber left. Webern is a town."), (101, clean)]
    got = {r.doc_id: r.text for r in surrogates.document_surrogates(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    for i, form in enumerate(forms):
        new = got[i].removeprefix("Reach me: ").removesuffix(", please")
        assert new != form and not any(part in new for part in form.replace(":", " ").split()[1:] if len(part) > 3), (form, new)
        if ":" not in form:
            assert [c for c in new if not c.isdigit()] == [c for c in form if not c.isdigit()]
    first, last = got[100].split()[1:3]
    assert got[100] == f"Dr {first} {last} called. {first} {last} said yes, and {last} left. Webern is a town." and last != "Weber"
    assert got[101] == clean


def test_colliding_surrogates_are_drawn_again(spark):
    # Made-up numbers: two digits leave few surrogates, so most first draws collide.
    rows = [("phone", f"1{i:02d}", None) for i in range(60)]
    got = surrogates.distinct_surrogates(spark.createDataFrame(rows, "kind string, known string, gender string").where("known < '130'"), "key").collect()
    assert len({r.new for r in got}) == len(got) == 30 and not {r.new for r in got} & {r.known for r in got}
