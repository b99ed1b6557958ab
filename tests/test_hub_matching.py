"""Suggested hubs against comparing every text with every hub, and the repaired history. All names are made up."""

import datetime as dt
import random
import re

from routecast.operators.hub_matching import hub_name_suggestions, repaired_history

HUBS = [
    (1, "TM001", "İzmir Transfer Merkezi"), (2, "TM002", "Izmit Transfer Merkezi"), (3, "TM003", "Çorum Aktarma"),
    (4, "TM004", "Çorlu Aktarma"), (5, "TM005", "Van"), (6, "TM006", "Ağrı  Dağı"), (7, "TM007", "Of"),
]
HUB_SCHEMA = "hub_id long, hub_code string, hub_name string"


def plain(text):
    return re.sub(r"\s+", " ", text.translate(str.maketrans("Iİı", "iii")).lower())


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def compare_all(text):
    distances = {}
    for hub_id, code, name in HUBS:
        by_name = edits(plain(text), plain(name))
        distances[hub_id] = 0 if plain(text) == plain(code) else by_name
    least = min(distances.values())
    nearest = [hub for hub, distance in distances.items() if distance == least]
    if least > 2:
        return "none", None, None, 0
    return ("clear", nearest[0], least, 1) if len(nearest) == 1 else ("unclear", None, least, len(nearest))


def test_suggestions_equal_comparing_all_pairs(spark):
    rng = random.Random(7)
    texts = {"İZMİR TRANSFER MERKEZİ", "IZMIR TRANSFER MERKEZI", "tm003", "TM00", "Çor Aktarma", "Vn", "x", "Ankara", "ağrı dağı", "Izmi Transfer Merkezi"}
    for _, _, name in HUBS:
        for _ in range(60):
            letters = list(name)
            for _ in range(rng.randint(1, 3)):
                place = rng.randrange(len(letters) + 1)
                letters[place : place + rng.randint(0, 1)] = rng.choice(["", "a", "İ", "r", " "])
            texts.add("".join(letters).strip() or "x")
    table = spark.createDataFrame([(t,) for t in sorted(texts)], "hub_text string")
    got = {r.hub_text: tuple(r)[1:] for r in hub_name_suggestions(table, spark.createDataFrame(HUBS, HUB_SCHEMA)).collect()}
    assert got == {text: compare_all(text) for text in texts}
    assert {status for status, *_ in got.values()} == {"clear", "unclear", "none"}


def test_history_is_repaired_record_by_record(spark):
    noon = dt.datetime(2026, 3, 1, 12)
    rows = [
        (1, "Van", " TM003 ", noon, "12.5"), (1, "Van", " TM003 ", noon, "12.5"), (2, "VAN", "Of", noon, "3"),
        (3, "Van", "Of", noon, "12,5"), (4, "Van", "Of", noon, "1,2,3"), (5, None, "Of", noon, "-4"),
        (6, "Van", "Nowhere", None, None), (7, "Van", "Of", noon, "-,5"), (8, "Van", "Of", noon, ","),
    ]
    raw = spark.createDataFrame(
        [(*row[1:], row[0]) for row in rows], "a string, b string, c timestamp_ntz, total_desi string, record_id long"
    )
    hubs = spark.createDataFrame(HUBS, HUB_SCHEMA)
    unknown = spark.createDataFrame([("VAN",), ("Nowhere",)], "hub_text string")
    got = {r.record_id: tuple(r)[1:] for r in repaired_history(raw, hubs, hub_name_suggestions(unknown, hubs)).collect()}
    day = noon.date()
    assert got == {
        1: (5, 3, day, 12.5, "sound"), 2: (5, 7, day, 3.0, "repaired"), 3: (5, 7, day, 12.5, "repaired"),
        4: (5, 7, day, None, "open"), 5: (None, 7, day, -4.0, "open"), 6: (5, None, None, None, "open"),
        7: (5, 7, day, -0.5, "repaired"), 8: (5, 7, day, None, "open"),
    }
