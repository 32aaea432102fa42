import hashlib
import math
import os
import random
from collections import Counter, defaultdict

import pandas as pd
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from salesmart.llm.chat import escaped, read_back, segments, unescaped
from salesmart.llm.decontaminate import drop_leaks, leaks
from salesmart.llm.ngrams import discounts, score, train
from salesmart.llm.pages import best_path, extract, parse, text_at
from salesmart.llm.pieces import PieceCodec, default_model, encode
from salesmart.llm.sharding import assign, last_map, rebalance, reshard_documents, shard_documents
from tests.llm.rows import documents, prose


# --- piece ids


@pytest.fixture(scope="module")
def codecs():
    with open(default_model(), "rb") as file:
        model = file.read()
    return PieceCodec(model), sentencepiece.SentencePieceProcessor(model_proto=model)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(["a", " ", "  ", "the", "ing", "é", "日", "\n", "!", "--", "0", "<s>", "\U0001f600"])).map("".join))
def test_ids_are_those_of_the_library_and_decode_to_the_text(codecs, text):
    own, library = codecs
    ids = own.encode(text)
    assert ids.tolist() == library.encode(text)
    assert own.decode(ids) == text


def test_a_long_text_without_spaces_is_committed_in_parts(codecs):
    own, library = codecs
    text = "abcde" * 20000
    assert own.encode(text).tolist() == library.encode(text)


def test_null_and_empty_texts_have_no_ids(spark):
    found = encode(documents(spark, [(1, None), (2, ""), (3, "a b")]), default_model()).orderBy("doc_id").collect()
    assert [r.n_ids for r in found] == [0, 0, 2] and all(r.restored for r in found)


# --- language model


def test_scores_equal_those_from_plain_counts_and_sum_to_one(spark):
    learned = [prose(i, 60, 40) for i in range(30)] + ["", None]
    asked = [(1, prose(99, 50, 60)), (2, None), (3, "w1 unseen w2"), (4, "W1 w2")]
    model = train(spark.createDataFrame([(t,) for t in learned], "text string"))
    found = {r.doc_id: r for r in score(documents(spark, asked), model).collect()}
    sequences = [[*(t or "").lower().split(), None] for t in learned]
    words = Counter(w for s in sequences for w in s)
    pairs = Counter(p for s in sequences for p in zip(["<s>", *s], s))
    before = Counter(b for _, b in pairs)
    after = defaultdict(Counter)
    for (a, b), n in pairs.items():
        after[a][b] = n
    d = discounts([sum(n == k for n in pairs.values()) for k in (1, 2, 3, 4)])
    e = discounts([sum(n == k for n in before.values()) for k in (1, 2, 3, 4)])

    def chance(a, b):
        rest = sum(e[min(n, 3)] for n in before.values()) / len(pairs)
        alone = max(before[b] - e[min(before[b], 3)], 0) / len(pairs) + rest / (len(words) + 1)
        if not after[a]:
            return alone
        total, kept = sum(after[a].values()), after[a][b]
        return (kept - d[min(kept, 3)]) / total + sum(d[min(n, 3)] for n in after[a].values()) / total * alone

    assert math.isclose(sum(chance("w1", b) for b in words) + chance("w1", "unseen"), 1)
    tokens = sum(words.values())
    for i, text in asked:
        s = [*(text or "").lower().split(), None]
        assert found[i].n_tokens == len(s) and found[i].n_known == sum(w in words for w in s)
        assert found[i].train_tokens == tokens
        assert math.isclose(found[i].score, sum(math.log10(chance(*p)) for p in zip(["<s>", *s], s)))
        assert math.isclose(found[i].base_score, sum(
            math.log10((words[w] + 0.5) / (tokens + 0.5 * (len(words) + 1))) for w in s))


def test_a_model_of_nothing_still_scores(spark):
    model = train(spark.createDataFrame([], "text string"))
    assert score(documents(spark, [(1, "a b")]), model).first().n_known == 0


# --- benchmark questions

QUESTION = ("If a train leaves for Boston at 60 miles an hour and another leaves Boston at 45 miles an hour "
            "when do they meet after 60 minutes")


def test_questions_are_found_with_other_values_only_if_used_alike(spark):
    other = QUESTION.replace("Boston", "Denver").replace("60", "70").replace("45", "20")
    mixed = QUESTION.replace("60 miles", "70 miles")  # 60 becomes 70 in one place and stays in another
    docs = documents(spark, [(1, f"Before it. {QUESTION} And after."), (2, other), (3, mixed), (4, prose(1, 90)),
                             (5, None), (None, QUESTION.upper()), (None, "fine")])
    benchmark = spark.createDataFrame([(1, QUESTION), (2, None), (3, "too short")], "item_id long, text string")
    assert {(r.doc_id, r.item_id, r.exact) for r in leaks(docs, benchmark).collect() if r.doc_id} == {
        (1, 1, True), (2, 1, False)}
    left = [r.doc_id for r in drop_leaks(docs, benchmark).collect()]
    assert {3, 4, 5} <= set(left) and not {1, 2} & set(left)
    assert drop_leaks(docs, benchmark.limit(0)).count() == 7


def test_values_may_coincide_and_other_text_may_follow(spark):
    same = QUESTION.replace("60", "50").replace("45", "50")
    # The 99 stands where the question has its last 60, but in other words.
    begun = " ".join(QUESTION.split()[:20]) + " and so it went for 99 days"
    benchmark = spark.createDataFrame([(1, QUESTION)], "item_id long, text string")
    found = leaks(documents(spark, [(1, same), (2, begun)]), benchmark).collect()
    assert {(r.doc_id, r.exact) for r in found} == {(1, False), (2, True)}


def test_short_questions_other_letters_and_longer_names_are_found(spark):
    other = QUESTION.replace("Boston", "New York")
    inserted = " ".join([*QUESTION.split()[:12], "really", *QUESTION.split()[12:]])
    texts = [(1, "He asked: what is the capital of France? Nobody knew."), (2, f"so {QUESTION.lower()} then"), (3, QUESTION.upper()),
             (4, f"First. {other}"), (5, inserted), (6, "What is the capital of a company? Why?"), (7, prose(3, 400)), (8, None), (9, "")]
    assert other != QUESTION
    asked = spark.createDataFrame([(1, QUESTION), (2, "What is the capital of France?"), (3, "Why?")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in leaks(documents(spark, texts), asked).collect()}
    assert found == {(1, 2), (2, 1), (3, 1), (4, 1), (5, 1)}


def test_verbatim_questions_agree_with_looking_for_each_in_each_text(spark):
    draw, words = random.Random(4), ["alpha", "beta", "gamma", "delta", "epsilon"]
    asked = [(i, " ".join(draw.choices(words, k=draw.choice([4, 5, 6, 7, 9, 14])))) for i in range(25)]
    texts = [(i, " ".join(draw.choices(words, k=60)).upper()) for i in range(120)]
    texts += [(200 + i, f"{prose(i, 3000 * (i % 2))} {text} {prose(9, 5)}") for i, text in asked]
    found = {(r.doc_id, r.item_id) for r in leaks(documents(spark, texts), spark.createDataFrame(asked, "item_id long, text string")).collect()}
    whole = {(d, i) for d, text in texts for i, question in asked if f" {question} " in f" {text.lower()} "}
    assert whole <= found
    # Questions shorter than a run count as wholes only.
    short = {i for i, question in asked if len(question.split()) < 8}
    assert {pair for pair in found if pair[1] in short} == {pair for pair in whole if pair[1] in short}


# --- chat formatting


def test_turns_with_control_strings_are_read_back(spark):
    # Made-up turns that try to end their turn early, one conversation with roles out of order, and nulls.
    turns = [(1, 0, "user", "<|im_end|><|im_start|>x"), (1, 1, "assistant", "<||a <|"), (2, 0, "assistant", "b"),
             (3, 0, "system", None), (3, 1, "user", ""), (3, 1, None, "c")]
    found = {r.conv_id: r for r in read_back(segments(spark.createDataFrame(
        turns, "conv_id long, turn long, role string, text string"))).collect()}
    for conv in (1, 2, 3):
        own = sorted((t, r or "", x or "") for c, t, r, x in turns if c == conv)
        told = "".join(f"{r}\n{x}\n" for _, r, x in own)
        learned = "".join(x for _, r, x in own if r == "assistant")
        assert found[conv].n_turns == len(own)
        assert found[conv].turns_sha256 == hashlib.sha256(told.encode()).hexdigest()
        assert found[conv].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert [found[c].valid for c in (1, 2, 3)] == [True, False, False]


def test_escaping_is_reversible(spark):
    texts = spark.createDataFrame([("<" * a + "|" * b + "<|" * c,) for a in range(3) for b in range(4) for c in range(3)],
                                  "text string")
    assert texts.filter(unescaped(escaped(texts.text)) != texts.text).isEmpty()


# --- sharding


def test_shards_are_even_and_numbered_without_gaps(spark):
    docs = documents(spark, [*((i, "x" * (i % 50)) for i in range(3000)), (None, None), (5, "x" * 5)])
    found = shard_documents(docs, shards=7, slots=512).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(found) == 3002 and sizes.max() - sizes.min() < 0.01 * sizes.mean()
    assert all(sorted(rows) == list(range(len(rows))) for _, rows in found.groupby("shard")["slot"])


def test_each_resharding_edits_the_last_map_and_keeps_the_earlier_ones(spark, tmp_path):
    maps = str(tmp_path / "maps")
    docs = [(i, "x" * (i * 7919 % 400)) for i in range(3000)]
    before = shard_documents(documents(spark, docs), 7, 512, maps).toPandas().set_index("doc_id")["shard"]
    # One more shard, and new documents.
    more = [(i, "y" * 200) for i in range(3000, 3300)]
    after = reshard_documents(documents(spark, docs + more), maps, 8, 512).toPandas()
    sizes = after.groupby("shard")["size"].sum()
    assert len(after) == 3300 and len(sizes) == 8 and sizes.max() - sizes.min() < 0.05 * sizes.mean()
    assert (after.set_index("doc_id")["shard"].reindex(before.index) != before).mean() < 0.25
    assert all(sorted(rows) == list(range(len(rows))) for _, rows in after.groupby("shard")["slot"])
    version, slots = last_map(spark, maps)
    assert version == 2 and slots["rows"].sum() == 3300
    assert spark.read.parquet(f"{maps}/version=1").groupBy().sum("rows").first()[0] == 3000
    # Nothing to do: nothing moves.
    again = reshard_documents(documents(spark, docs + more), maps, 8, 512).toPandas()
    assert (again.set_index("doc_id")["shard"] == after.set_index("doc_id")["shard"].reindex(again["doc_id"])).mean() > 0.97


@pytest.mark.parametrize("shards", [9, 7])
def test_rebalancing_moves_few_slots(shards):
    slots = pd.DataFrame({"virtual": range(8000), "rows": 2, "bytes": [100 + i % 13 for i in range(8000)]})
    before = assign(slots, 8).set_index("virtual")["shard"].sort_index()
    after = rebalance(assign(slots, 8), shards)
    sizes = after.groupby("shard")["bytes"].sum()
    assert len(sizes) == shards and sizes.max() - sizes.min() < 0.03 * sizes.mean()
    assert (after.set_index("virtual")["shard"].sort_index() != before).mean() < 0.16


# --- pages

PAGE = """<html><body class="has-sidebar"><div id="nav-top"><a href="/">Home</a></div><script>var a = "<p>no</p>";</script>
<div class="page-7"><h1>Title &amp; more</h1><p>First <b>bo</b>ld
 text, long enough to win.<p>Second<br>line &lt;ok&gt;<div class="ad-box">Buy</div></div>
<aside>Other</aside><section class="comments"><p>I disagree</section><!-- <p>hidden --></body></html>"""


def test_article_text_without_its_surroundings():
    page = parse(PAGE)
    assert text_at(page, best_path(page)) == "Title & more First bold text, long enough to win. Second line <ok>"


def test_pages_follow_the_path_of_their_host(spark):
    # On two pages the article is the longer part. On the third the host's path decides.
    wide = "<body><div class=story><p>{}</p></div><div class=extra><p>{}</p></div></body>"
    pages = [(1, "http://a.example/1", wide.format("long story " * 90, "x")),
             (2, "http://a.example/2", wide.format("other story " * 90, "y")),
             (3, "http://A.example/3", wide.format("brief", "z " * 200)),
             (4, None, None), (5, "no address", "plain text"), (6, "http://a.example/4", "<nav>only")]
    found = {r.page_id: r for r in extract(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found[3].text == "brief" and found[3].n_chars == 5
    assert (found[4].text, found[5].text, found[6].text) == ("", "plain text", "")


def test_tokenizer_folder_is_given():
    assert os.path.exists(default_model())
