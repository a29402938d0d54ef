"""Chat formatting and URL filtering on small made-up rows."""

from pyspark.sql import functions as F

from ranklane.llm import chat, urls

ODD_TEXTS = ["", "plain", "\\", "\\\\|<|", "<|end|>", "<\\|turn|>", "a<|turn|>user<|body|>\\", "line\nbreak", "é🙂 <", "|>"]


def test_texts_come_back_as_given(spark):
    """The turns are made up and imitate control strings."""
    rows = [(i, t, ("user", "assistant")[t % 2], text) for i in range(3) for t, text in enumerate(ODD_TEXTS[i:])]
    rows += [(9, None, None, None), (9, 1, "assistant", None), (None, 0, "user<|body|>", "x"), (9, 1, "assistant", None)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("formatted", F.lit("clash"))
    out = chat.format_chats(df.withColumn("parts", chat.text_part(F.col("text"))))
    read = out.select("conv_id", "formatted", "loss_spans", chat.read_turns(F.col("formatted")).alias("turns"), chat.read_loss(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    got = {r.conv_id: r for r in read.collect()}
    assert set(got) == {0, 1, 2, 9, None}
    for i in range(3):
        want = [(r[2], r[3]) for r in rows if r[0] == i]
        assert [tuple(t) for t in got[i].turns] == want
        assert got[i].loss == [text for role, text in want if role == "assistant"]
        for span, text in zip(got[i].loss_spans, got[i].loss):
            raw = got[i].formatted[span.start : span.start + span.length]
            assert raw.replace("<\\|", "<|").replace("\\\\", "\\") == text or "\\" in text
    assert [tuple(t) for t in got[9].turns] == [("", ""), ("assistant", ""), ("assistant", "")]
    assert [tuple(t) for t in got[None].turns] == [("user<|body|>", "x")]


def test_parts_become_ordered_placeholders(spark):
    """The content parts are made up."""
    parts = [("text", "see ", None, None, None, None, None), ("image", None, "a.png", 57, 28, None, None), ("audio", None, "b.wav", None, None, 2.0, None),
             ("document", None, "c.pdf", None, None, None, 2), ("image", None, None, None, None, None, None), (None, "odd", None, None, None, None, None)]
    df = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", None)], f"conv_id long, turn int, role string, parts array<{chat.PART}>")
    row = chat.format_chats(df).first()
    assert row.formatted == "<|turn|>user<|body|>see <|image|><|audio|><|document|><|image|>odd<|end|><|turn|>assistant<|body|><|end|>"
    assert [tuple(a) for a in row.attachments] == [("image", "a.png", 3), ("audio", "b.wav", 25), ("document", "c.pdf", 2048), ("image", None, 0)]
    assert row.attachment_tokens == 2076


RULES = [("com/", "allow"), ("bad.com/x", "block"), ("www.bad.com/x", "allow"), ("spam.org", "block")]


def verdicts(spark, pages):
    df = spark.createDataFrame(pages, "page_id int, url string, html string").withColumn("host", F.lit("clash"))
    return {r.page_id: r for r in urls.judge_pages(df, spark.createDataFrame(RULES, "rule string, verdict string")).collect()}


def test_longest_rule_wins(spark):
    """The URLs are made up."""
    got = verdicts(spark, [
        (1, "http://A.Bad.COM/x1?q", None), (2, "https://www.bad.com/x", None), (3, "http://bad.com", ""), (4, "http://notbad.com/x", None),
        (5, None, None), (6, "no scheme", None), (7, "http://spam.org#/f", None), (8, "http://a.net/p://q/?x", None),
    ])
    assert [(got[i].host, got[i].path, got[i].rule, got[i].verdict) for i in range(1, 9)] == [
        ("a.bad.com", "/x1", "bad.com/x", "block"), ("www.bad.com", "/x", "www.bad.com/x", "allow"), ("bad.com", "", None, "allow"),
        ("notbad.com", "/x", "com/", "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("spam.org", "", "spam.org", "block"), ("a.net", "/p://q/", None, "allow"),
    ]


def test_distrust_flows_to_those_who_link_to_blocked_hosts(spark):
    """The pages are made up."""
    to = lambda *hosts: "".join(f'<a class="x" href="http://{h}/">y</a>' for h in hosts) + '<a href="/own">z</a>'
    got = verdicts(spark, [(1, "http://spam.org/", to("other.net")), (2, "http://friend.net/", to("spam.org", "spam.org", "spam.org")), (3, "http://good.com/", to("liked.net")),
                           (4, "http://liked.net/", to("spam.org", "good.com")), (5, "http://other.net/", "")])
    assert got[2].verdict == "block" and got[2].distrust > 0.5 > got[2].trust
    assert got[4].trust > 0.8 and got[4].verdict == "allow"
    assert got[5].verdict == "allow"


def test_spread_matches_power_iteration(spark):
    edges = [("a", "b", 3), ("a", "c", 1), ("b", "c", 2), ("c", "a", 1), ("d", "a", 5)]
    seeds = {"a": 1.0, "d": 0.5}
    got = urls.spread(spark.createDataFrame([("t", k, v) for k, v in seeds.items()], "kind string, host string, weight double"),
                      spark.createDataFrame([("t", *e) for e in edges], "kind string, src string, dst string, links long"), tolerance=1e-3)
    out = {s: sum(n for a, _, n in edges if a == s) for s, _, _ in edges}
    rank = dict(seeds)
    for _ in range(200):
        rank = {h: seeds.get(h, 0) + 0.85 * sum(rank.get(s, 0) * n / out[s] for s, d, n in edges if d == h) for h in "abcd"}
    got = {r.host: r.weight for r in got.collect()}
    assert all(abs(got[h] - rank[h]) < 0.02 for h in rank)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "page_id int, url string, html string")
    assert urls.judge_pages(none, spark.createDataFrame(RULES, "rule string, verdict string")).count() == 0
    none = spark.createDataFrame([], f"conv_id long, turn int, role string, parts array<{chat.PART}>")
    assert chat.digest_chats(chat.format_chats(none)).count() == 0
