"""Results of the corpus operators against brute force, round trips and planted cases."""

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from starling.llm import bpe, decontamination, legacy_archive, main_text, nearest, personal_data, pieces, sharding, simhash, token_blocks, toxicity
from starling.llm.components import connected_components
from starling.llm.pieces import KnownPieces, encode_column


def test_index_links_what_brute_force_links():
    rng = np.random.default_rng(1)
    seeds = rng.integers(0, 2**63, 40, dtype=np.uint64)
    codes = np.unique(np.concatenate([seeds] + [seeds ^ (np.uint64(1) << rng.integers(0, 64, 40, dtype=np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 40, dtype=np.uint64)) for _ in range(12)]))
    a, b = simhash.GrayIndex(codes, np.zeros(len(codes), np.int64), 4).link()
    root = {int(c): int(c) for c in codes} | dict(zip(a.tolist(), b.tolist()))
    near = np.bitwise_count(codes[:, None] ^ codes[None, :]) <= 4
    group = np.arange(len(codes))
    for _ in range(len(codes)):
        new = np.where(near, group[None, :], len(codes)).min(1)
        if (new == group).all():
            break
        group = new
    same = np.array([root[int(c)] for c in codes])
    assert ((same[:, None] == same[None, :]) == (group[:, None] == group[None, :])).all()


def test_close_codes_share_a_segment_pair():
    masks = simhash.segment_masks(4)
    for _ in range(2000):
        flips = sum(1 << b for b in random.sample(range(64), 4))
        assert any(flips & m == 0 for m in masks)


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(50)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {i: 0 for i in range(1, 51)} | {101: 100}


def test_one_document_of_each_group_stays(spark):
    base = " ".join(f"w{i}" for i in range(400))
    docs = spark.createDataFrame([(5, base), (3, base), (9, base + " end"), (7, "something else altogether"), (7, "something else altogether")], "doc_id long, text string")
    assert sorted(r.doc_id for r in simhash.drop_near_duplicates(docs).collect()) == [3, 7]


def test_fingerprints_and_groups_agree_with_plain_python(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcXYZé", k=3))
    texts: list[str | None] = [None, "", " \t ", "One Two", "one two"]
    for _ in range(12):
        words = [word() for _ in range(600)]
        for _ in range(5):
            words[rng.randrange(600)] = word()
            texts.append(" ".join(words))
    rows = [(i, text) for i, text in zip(rng.sample(range(1000), len(texts)), texts)] + [(None, texts[-1]), (None, "no id at all")]

    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    codes = [plain(text) for _, text in rows]
    group = [1000 if i is None else i for i, _ in rows]
    for _ in rows:
        group = [min(g for g, d in zip(group, codes) if (c ^ d).bit_count() <= 4) for c in codes]
    expected = [(str(i), f"{c:016x}", None if g == 1000 else g) for (i, _), c, g in zip(rows, codes, group)]
    assert len(set(group)) < len(set(codes)) - 5  # different fingerprints are linked
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, expected)) == sorted(str((str(r.doc_id), r.fingerprint, r.component_id)) for r in found)


def test_encoders_agree_with_tiktoken(monkeypatch):
    monkeypatch.setattr(pieces, "KNOWN_PIECES", 3000)  # so that some are forgotten
    folder = os.environ["TOKENIZER_DIR"]
    tokens = bpe.read_ranks(os.path.join(folder, bpe.RANK_FILE))
    encoder = bpe.BytePairEncoder(tokens)
    assert sorted(encoder.whole.slots) == list(range(len(tokens)))
    with open(os.path.join(folder, token_blocks.TOKENIZER_FILE), encoding="utf-8") as file:
        library = token_blocks.LibraryTokenizer(file.read())
    other = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    parts = ["a", "the", "The", " ", "  ", "\n", "\n\n", "\t", "\x1c", "\x85", "\xa0", "\u3000", "é", "²", "7", "!", ".", "-", "_", "'s", "'", "中", "😀", "\r", "e\u0301"]
    for known in (KnownPieces(encoder.pieces), KnownPieces(library.pieces)):
        for _ in range(3):  # later batches meet known pieces
            texts = ["".join(random.choices(parts, k=random.randrange(30))) for _ in range(2000)]
            ids, offsets = encode_column(pa.array(texts), known)
            for i, text in enumerate(texts):
                assert ids[offsets[i] : offsets[i + 1]].tolist() == other.encode_ordinary(text)


@pytest.mark.parametrize("n", [0, 1, 255, 600, 40_000])
def test_block_round_trip_and_damage(n):
    ids = np.random.default_rng(n).zipf(1.3, n) % 50_000
    block = token_blocks.write_block(pa.array([4, None]), np.array([n // 2, n - n // 2]), ids)
    names, lengths, back = token_blocks.read_block(block)
    assert names.to_pylist() == [4, None] and lengths.sum() == n and (back == ids).all()
    with pytest.raises(ValueError):
        token_blocks.read_block(block[:-1] + bytes([block[-1] ^ 1]))  # deliberately damaged


def test_edited_passages_are_found():
    rng = random.Random(2)
    passages = [bytes(rng.choices(b"abcdefgh ", k=rng.randrange(60, 400))) for _ in range(30)]
    index = decontamination.PassageIndex(passages)
    for i, passage in enumerate(passages):
        text = bytearray(passage)
        for _ in range(int(index.budget[i])):
            text[rng.randrange(len(text))] = ord("z")
        data = np.frombuffer(b"first document" + b"before " * 5 + bytes(text).upper() + b" after", np.uint8)
        assert (1, i) in {(row, item) for row, item, _ in index.matches(data, np.array([0, 14, len(data)]))}
    clean = np.frombuffer(bytes(rng.choices(b"abcdefgh ", k=50_000)), np.uint8)
    assert not list(index.matches(clean, np.array([0, len(clean)])))


def test_short_passages_are_found(spark):
    benchmark = spark.createDataFrame([(1, "Who wrote Hamlet?"), (2, "7 + 5 = ?"), (3, "cat"), (4, "Name the capital of Peru."), (5, "?"), (6, "CAT")], "item_id long, text string")
    texts = ["So: who wrote Hamlot?", "is 7 + 5 = ? hard", "“Cat”", "concatenate, écat", "name the capitol of Peru.", "Why? ca", "t"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = {(r.doc_id, r.item_id, r.edits) for r in decontamination.find_passages(docs, benchmark).collect()}
    assert found == {(0, 1, 1), (1, 2, 0), (2, 3, 0), (2, 6, 0), (4, 4, 1)}
    assert sorted(r.doc_id for r in decontamination.drop_contaminated(docs, benchmark).collect()) == [3, 5, 6]


def test_passages_in_several_blocks(spark, monkeypatch):
    rng = random.Random(3)
    passages = ["".join(rng.choices("abcdefgh ", k=90)) + "x" for _ in range(50)]
    benchmark = spark.createDataFrame(list(enumerate(passages)), "item_id long, text string")
    docs = spark.createDataFrame([(i, f"before {p} after") for i, p in enumerate(passages)] + [(99, "clean")], "doc_id long, text string")
    for limit in (decontamination.BYTES_AT_ONCE, 1000):
        monkeypatch.setattr(decontamination, "BYTES_AT_ONCE", limit)
        assert len(list(decontamination.passage_blocks(benchmark))) == (1 if limit > 1000 else 5)
        assert sorted(tuple(r) for r in decontamination.find_passages(docs, benchmark).collect()) == [(i, i, 0) for i in range(50)]
        assert [r.doc_id for r in decontamination.drop_contaminated(docs, benchmark).collect()] == [99]


def test_neighbours_agree_with_brute_force(spark):
    rng = np.random.default_rng(3)
    data = rng.standard_normal((800, 48))
    data[700:] = data[:100]  # ties
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "vec_id long, embedding array<double>").repartition(3)
    found = nearest.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0")).collect()
    unit = data / np.linalg.norm(data, axis=1)[:, None]
    for q in range(0, 800, 50):
        score = (unit * unit[q]).sum(1)
        score[q] = -9
        assert [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == q] == np.lexsort((np.arange(800), -score))[:5].tolist()


def test_shards_are_even_and_gapless(spark):
    docs = spark.createDataFrame([(i % 900, f"text {i % 7}") for i in range(1003)], "doc_id long, text string")
    shards: dict[int, list[int]] = {}
    for r in sharding.assign_shards(docs, 8).collect():
        shards.setdefault(r.shard, []).append(r.slot)
    assert sorted({len(x) for x in shards.values()}) == [125, 126]
    assert all(sorted(x) == list(range(len(x))) for x in shards.values())


def test_one_more_shard_moves_few_rows():
    counts = {slot: 3 for slot in range(sharding.SLOTS)}
    where = [{(m[0], k): m[3] for m in sharding.fill_ring(counts, n) for k in range(m[1], m[2])} for n in (8, 9)]
    moved = sum(where[0][k] != where[1][k] for k in where[0]) / len(where[0])
    assert moved < 0.5  # dealing rows out in turn would move eight ninths


def test_archive_conversion_round_trip(spark, scratch_dir):
    # Made-up archives of both versions; one page is stored twice.
    one = b"filedesc://a 0.0.0.0 20010203040506 text/plain 5\n1 0 x\n" + b"http://a.example/x y 1.2.3.4 20010203 text/html 26\nHTTP/1.0 200 OK\r\n\r\n<p>hi\r\n\n"
    two = b"filedesc://b 0.0.0.0 20010203040506 text/plain 200 - - 0 b 5\n2 0 x\n" + b"http://b.example/ 1.2.3.4 20020304050607 text/html 200 - - 9 b 26\nHTTP/1.0 200 OK\r\n\r\n<p>hi\r\n\n"
    one = one.replace(b"html 26", b"html 25")[:0] + one.replace(b" 26\n", b" %d\n" % len(b"HTTP/1.0 200 OK\r\n\r\n<p>hi\r\n"))
    two = two.replace(b" 26\n", b" %d\n" % len(b"HTTP/1.0 200 OK\r\n\r\n<p>hi\r\n"))
    records = legacy_archive.convert_arc(spark.createDataFrame([(one,), (two,)], "content binary"))
    path = f"{scratch_dir}/warc"
    legacy_archive.write_warc(records, path, order="url")
    a, b = legacy_archive.read_warc(spark, path).orderBy("url").collect()
    assert (a.url, a.date, a.record_type, a.payload, a.payload_bytes) == ("http://a.example/x y", "2001-02-03T00:00:00Z", "revisit", None, 7)
    assert (b.date, b.record_type, bytes(b.payload), a.refers_to) == ("2002-03-04T05:06:07Z", "response", b"<p>hi\r\n", b.record_id)
    assert a.payload_digest == b.payload_digest and a.record_id != b.record_id


def test_main_text_leaves_boilerplate_out():
    page = """<html><head><title>t</title></head><body><header><a href="/">Home</a></header><div class="cookie-notice">We use cookies.</div>
    <nav><ul><li><a href=x>Menu</a></ul></nav><main><h1>A &amp; B</h1><p>First <b>bold</b>
    line<br>goes on.<p>Second.<script>var s = "<p>no</p>"</script><form>Name <input></form><div class="ad">Buy!</div></main>
    <aside>More</aside><section id="comments"><p>Nice article, thanks for it all!</p></section><footer>&copy; 2020</footer></body></html>"""
    assert main_text.extract(page) == "A & B\n\nFirst bold line goes on.\n\nSecond."


@pytest.mark.parametrize("start", ["<head><title>t</title>", "<button>", "<select>", "<svg>", "<object data=x>", "<noscript>", "<svg><svg></svg></svg>"])
def test_elements_without_end_tag_keep_the_page(start):
    story = "A story long enough to count as the text of its page. " * 3
    page = f"<html>{start}<body><article><p>{story}<p>{story}</article><button>Send</button><svg><text>x</text></svg></body></html>"
    assert main_text.extract(page) == f"{story.strip()}\n\n{story.strip()}"
    assert main_text.extract(f"<p>{story}<script>var a = 1; <p>{story}") == story.strip()


@pytest.mark.parametrize("wrapper", ['class="content has-sidebar"', 'class="has-sidebar"', 'id="page-with-comments"', 'role="search"'])
@pytest.mark.parametrize("inner", ["article", "main", "div"])
def test_names_of_wrappers_do_not_hide_the_article(wrapper, inner):
    # Invented page and comments.
    story = "A story long enough to count as the text of its page. " * 4
    comments = "".join(f'<li class="comment"><article class="comment-body"><p>{"I read this twice and liked it. " * 7}</article></li>' for _ in range(3 if inner == "div" else 12))
    page = f"""<body><div {wrapper}><{inner}><h1>Title</h1><p>{story}<p>{story}<p>{story}<div class="ad">{"Buy now! " * 9}</div></{inner}>
    <div class="sidebar"><a href=x>More stories of this kind</a></div></div><ol class="comment-list">{comments}</ol></body>"""
    assert main_text.extract(page).removeprefix("Title\n\n") == "\n\n".join([story.strip()] * 3)


def test_minimum_cut_is_minimal():
    rng = random.Random(5)
    for _ in range(60):
        n = rng.randrange(1, 9)
        scores = [rng.uniform(-1, 1) for _ in range(n)]
        near = [{} for _ in range(n)]
        for i in range(1, n):
            for j in {i - 1, rng.randrange(i)}:
                near[i][j] = near[j][i] = 0.4
        cost = lambda x: sum(-s for s, k in zip(scores, x) if k) + sum(w for i in range(n) for j, w in near[i].items() if i < j and x[i] != x[j])
        best = min(cost([m >> i & 1 for i in range(n)]) for m in range(1 << n))
        assert abs(cost(main_text.minimum_cut(scores, near)) - best) < 1e-9


def test_redaction(spark):
    # Invented addresses and numbers.
    text = "Write to jo.e@mail.example.com or +1 (262) 555-0152 é 10.0.0.1, card 4111 1111 1111 1111, not 4111 1111 1111 1112."
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert personal_data.redact(docs).first().text == "Write to <email> or <phone> é <ip>, card <card>, not 4111 1111 1111 1112."


# Invented addresses and numbers in wider forms, and numbers that only look like them.
WIDER = "Write to jo.e [at] mail.example.com or call (0262) 555-0152 now, card 4111.1111.1111.1111, not 4111.1111.1111.1112 or 12 (at) 3.50 each."
WIDER_REDACTED = "Write to <email> or call <phone> now, card <card>, not 4111.1111.1111.1112 or 12 (at) 3.50 each."


def test_wider_forms_in_a_small_table(spark):
    for others in ([], [(2, "1234 and 56, 78, 90")], [(2, "mail a@b.example")]):
        docs = spark.createDataFrame([(1, WIDER), *others], "doc_id long, text string")
        assert personal_data.redact(docs).where("doc_id = 1").first().text == WIDER_REDACTED


def test_phone_number_before_a_comma(spark):
    docs = spark.createDataFrame([(1, "Ring (030) 1234567, please.")], "doc_id long, text string")  # invented number
    assert personal_data.redact(docs).first().text == "Ring <phone>, please."


def test_wider_forms_beside_number_tables(spark):
    rng = random.Random(4)

    def card():
        number = f"4{rng.randrange(10**14):014}"
        total = sum(sum(divmod(int(d) * (2 - k % 2), 10)) for k, d in enumerate(number))
        return number + str(-total % 10)

    # Invented people, and one table that holds far more numbers than they do.
    people = [f"Ask n{i}.x@mail{i % 9}.example.com, +{rng.randrange(1, 99)} ({rng.randrange(100, 999)}) 555-{rng.randrange(1000, 9999)}, {card()}, 10.{i % 250}.{rng.randrange(250)}.7 for it." for i in range(600)]
    table = [" | ".join(str(rng.randrange(10, 9999)) for _ in range(1000)) for _ in range(40)]
    docs = spark.createDataFrame(list(enumerate([WIDER, *people, *table])), "doc_id long, text string")
    spans = personal_data.candidates(docs.select(F.col("doc_id").alias("row_id"), "text")).cache()
    model = personal_data.fit_spans(spans, 400)
    assert set(model.thresholds) == set(personal_data.WIDE)
    assert {r.found for r in model.choose(spans.where("NOT strict AND row_id = 0")).collect()} == {"jo.e [at] mail.example.com", "(0262) 555-0152", "4111.1111.1111.1111"}
    # Unseen texts, invented as well: three real spans each, and three look-alikes.
    unseen, real = [], set()
    for i in range(200):
        good, phone = card(), f"0{rng.randrange(100, 999)} 555-{rng.randrange(1000, 9999)}"
        bad = good[:-1] + str((int(good[-1]) + 3) % 10)
        dotted, wrong = (".".join(x[k : k + 4] for k in (0, 4, 8, 12)) for x in (good, bad))
        unseen.append((i, f"By u{i} [at] site{i % 7}.example.org or {phone}, {dotted}; {wrong}, {i} (at) {i}.75, 0{rng.randrange(100, 999)} 1111 2222 3333"))
        real |= {(i, f"u{i} [at] site{i % 7}.example.org"), (i, phone), (i, dotted)}
    others = personal_data.candidates(spark.createDataFrame(unseen, "row_id long, text string")).where("NOT strict")
    found = {(r.row_id, r.found) for r in model.choose(others).collect()}
    assert len(found & real) > 0.95 * len(real) and len(found & real) > 0.95 * len(found)


def test_toxic_clauses_learnt_from_labels(spark, data_root):
    grammar = toxicity.Grammar({"idiot$": 1.0}, toxicity.PRIOR.tolist())
    docs = spark.createDataFrame([(1, "You are an idiot."), (2, "He is not an idiot."), (3, "A kind word.")], "doc_id long, text string")
    score = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, grammar).collect()}
    assert score[1] > score[2] > score[3]
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").collect()}
    rows = [(labels[r.doc_id], r.predicted) for r in toxicity.document_toxicity(spark, f"{data_root}/sf0.1").collect() if r.held_out and r.doc_id in labels]
    assert sum(a == b for a, b in rows) / len(rows) > 0.96
    assert sum(a and b for a, b in rows) / sum(a for a, _ in rows) > 0.8


def test_negation_in_contractions(spark):
    grammar = toxicity.Grammar({"idiot$": 1.0}, toxicity.PRIOR.tolist())
    texts = ["You are not an idiot.", "You aren't an idiot.", "He isn’t an idiot.", "You AREN'T an idiot."]  # invented
    docs = spark.createDataFrame([*enumerate(texts), (9, "You are an idiot.")], "doc_id long, text string")
    score = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, grammar).collect()}
    assert {score[i] for i in range(4)} == {score[0]} and score[0] < 0.5 < score[9]


def test_threats_and_long_texts_teach_the_grammar(spark):
    # Invented texts: "hurt" is harmless unless somebody is named, and one insult stands only at the end of long texts.
    rng = random.Random(6)
    filler = lambda n: " ".join("".join(rng.choices("abdegiklmnoprstuv", k=5)) for _ in range(n))
    rows = [(f"{filler(20)}. I will hurt you badly. {filler(9)}", 1) for _ in range(40)] + [(f"{filler(5000)}. A zworf", 1) for _ in range(20)]
    rows += [(f"{filler(20)}. My knee hurt badly. Thank you for {filler(9)}", 0) for _ in range(300)]
    rows += [(f"{filler(5000)}. A knee", 0) for _ in range(80)]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(rows)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, toxic) for i, (_, toxic) in enumerate(rows)], "doc_id long, toxic int")
    grammar = toxicity.fit_grammar(docs, labels)
    assert any("hurt$".startswith(start) for start in grammar.threats) and any("zworf$".startswith(start) for start in grammar.insults)
    new = [(1, "They will hurt you"), (2, "What a zworf"), (3, "The knee hurt"), (4, "Thank you badly")]
    assert {r.doc_id: r.score >= 0.7 for r in toxicity.score_toxicity(spark.createDataFrame(new, "doc_id long, text string"), grammar).collect()} == {1: True, 2: True, 3: False, 4: False}


LINES = [f"Line {i} of a short poem" for i in range(12)]


@pytest.mark.parametrize("element", ["div", "article", "section", "body"])
@pytest.mark.parametrize("line", ["<p>{}</p>", "<li>{}", "<div>{}</div>"])
def test_article_of_short_lines(element, line):
    menu = "<ul>" + "".join(f'<li><a href="/{i}">Section {i}</a></li>' for i in range(9)) + "</ul>"
    page = f"<html><body>{menu}<{element}>{''.join(line.format(x) for x in LINES)}</{element}><footer>Imprint</footer></body></html>"
    assert main_text.extract(page) == "\n\n".join(LINES)


def test_cut_keeps_a_short_answer_between_long_ones():
    story = "A story long enough to count as the text of its page. " * 4
    page = f"<body><div><p>{story}</div><div><p>Yes.</div><div><p>{story}</div><div><p>Ad</div><div><a href=x>Home</a></div></body>"
    found = main_text.blocks(page)
    labels = main_text.minimum_cut([b.score for b in found], main_text.edges(found))
    assert found[1].text == "Yes." and found[1].score < 0 and labels == [True, True, True, False, False]
