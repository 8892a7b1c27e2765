"""Text readers on files written here: declared schemas, leading zeros, encodings, fixed width."""

import os

from starling.sources import text
from starling.sources.housing import parse_fixed_width


def _write(folder, name, content, encoding="utf-8"):
    path = os.path.join(folder, name)
    with open(path, "w", encoding=encoding, newline="") as f:
        f.write(content)
    return path


def test_ratings_text_round_trip(spark, tmp_path):
    path = _write(tmp_path, "u.data", "196\t242\t3\t881250949\n186\t302\t3\t891717742\n")
    rows = text.read_ratings_text(spark, path).orderBy("user_id").collect()
    assert [tuple(r) for r in rows] == [(186, 302, 3, 891717742), (196, 242, 3, 881250949)]
    assert text.read_ratings_text(spark, path).schema.simpleString() == (
        "struct<user_id:bigint,item_id:bigint,rating:int,rated_at:bigint>"
    )


def test_users_text_keeps_zip_codes(spark, tmp_path):
    path = _write(tmp_path, "u.user", "1|24|M|technician|01234\n2|53|F|other|94043\n")
    raw = text.read_users_text(spark, path).orderBy("user_id").collect()
    assert raw[0].zip_code == "01234" and raw[0].age == "24"
    typed = text.read_users_text(spark, path, typed=True).orderBy("user_id").collect()
    assert typed[0].age == 24 and typed[0].zip_code == "01234"


def test_items_text_with_latin1_titles(spark, tmp_path):
    flags = "|".join(["0"] * 18 + ["1"])
    # A made-up catalogue line whose title is stored in ISO-8859-1.
    path = _write(tmp_path, "u.item", f"1|Café (1995)|01-Jan-1995||http://x|{flags}\n", encoding="latin-1")
    row = text.read_items_text(spark, path, encoding="ISO-8859-1").first()
    assert row.title == "Café (1995)" and row.genre_array == [0] * 18 + [1] and row.item_id == 1


def test_fixed_width_lines_from_text(spark, tmp_path):
    line = "".join(f"{v:>{w}}" for v, w in zip(["2.5"] * 14, [8, 7, 8, 3, 8, 8, 7, 8, 4, 7, 7, 7, 7, 7]))
    path = _write(tmp_path, "housing.data", line + "\n" + line[:40] + "\n")
    lines = text.read_lines(spark, path)
    parsed = parse_fixed_width(lines, keep=("value",)).collect()
    assert parsed[0].medv == 2.5 and parsed[1].medv is None and parsed[1].crim == 2.5
