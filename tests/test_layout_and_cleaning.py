import pytest

from transitlens.functions.numeric import clean_count, parse_decimal
from transitlens.functions.text import field_count
from transitlens.operators import cleaning, reshape
from transitlens.operators.layout import CHINESE_WEEKDAYS, LayoutError, layout_from_columns, parse_slot_name

from .fixtures import EXPORT_COLUMNS, SLOT_COLUMNS, export_frame


def test_layout_positions_follow_export_order():
    lay = layout_from_columns(EXPORT_COLUMNS)
    assert lay.size == 145
    assert lay.slots[0].column_name == "mon_04" and (lay.slots[0].day, lay.slots[0].hour) == (0, 4)
    assert (lay.slots[20].day, lay.slots[20].hour) == (2, 0)  # wed_00
    assert (lay.slots[41].day, lay.slots[41].hour) == (1, 4)  # tue_04
    assert (lay.slots[124].day, lay.slots[124].hour) == (6, 2)  # sun_02
    assert len({(s.day, s.hour) for s in lay.slots}) == 145


def test_chinese_weekday_prefixes():
    assert parse_slot_name("星期一_04", CHINESE_WEEKDAYS) == (0, 4)
    assert parse_slot_name("星期日_23", CHINESE_WEEKDAYS) == (6, 23) and parse_slot_name("星期日_23") is None
    assert parse_slot_name("mon_24") is None
    assert parse_slot_name("monday_04") is None


@pytest.mark.parametrize(
    "columns",
    [
        ["card", "mon_04"],
        ["cardId", "mon_04", "mon_4"],
        ["cardId", "mon_04", "mon_04"],
        ["cardId", "xyz_04"],
    ],
)
def test_bad_layouts_are_refused(columns):
    with pytest.raises(LayoutError):
        layout_from_columns(columns)


def test_index_valued_vector_grid(spark):
    lay = layout_from_columns(EXPORT_COLUMNS)
    df = spark.createDataFrame([([float(i + 1) for i in range(145)],)], "v array<double>")
    week = reshape.week_array_sql([f"get(v, {p})" for p in range(145)], lay)
    grid = {(r.day, r.hour): r.value for r in reshape.explode_week(df, week, [], "value").collect()}
    assert len(grid) == 168
    assert sum(1 for v in grid.values() if v == 0) == 23
    assert sum(grid.values()) == 10585
    assert grid[(0, 4)] == 1 and grid[(0, 23)] == 20
    assert grid[(1, 4)] == 42 and grid[(2, 0)] == 21 and grid[(2, 4)] == 22
    assert grid[(3, 0)] == 103 and grid[(4, 4)] == 62 and grid[(5, 0)] == 82
    assert grid[(6, 0)] == 124 and grid[(6, 2)] == 125 and grid[(6, 4)] == 126 and grid[(6, 23)] == 145
    assert grid[(6, 1)] == 0 and grid[(6, 3)] == 0 and grid[(0, 0)] == 0


def test_cell_cleaning(spark):
    # Made-up dirty cells.
    cells = ["x", "", "NaN", None, " 2 ", "1e2", "3.0", "-1", "null", "1d", "Infinity", "0x10", "1e400", ".5", "7."]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [r[0] for r in df.select(clean_count("c")).collect()]
    assert got == [0.0, 0.0, 0.0, 0.0, 2.0, 100.0, 3.0, -1.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.5, 7.0]
    parsed = [r[0] for r in df.select(parse_decimal("c")).collect()]
    assert parsed[:6] == [None, None, None, None, 2.0, 100.0]


def test_clean_export_keeps_every_row(spark):
    rows = [("1", {"mon_04": "3"}), ("1", {"mon_04": "3"}), (None, {"sun_23": " 2 "})]
    vectors, lay = cleaning.clean_export(export_frame(spark, rows))
    got = vectors.collect()
    assert len(got) == 3
    assert got[0].slots[0] == 3.0 and sum(got[0].slots) == 3.0
    assert got[2].card_id is None and got[2].slots[SLOT_COLUMNS.index("sun_23")] == 2.0


def test_duplicate_keys(spark):
    rows = [("a", {}), ("a", {}), ("b", {"mon_05": "1"}), ("b", {}), ("b", {}), ("c", {}), (None, {}), (None, {})]
    got = {r.card_id: (r.copies, r.variants) for r in cleaning.duplicate_keys(export_frame(spark, rows)).collect()}
    assert got == {"a": (2, 1), "b": (3, 2)}


def test_field_count(spark):
    lines = ["a,b,,", ",,,", "", "a,b,\r", "a", "a,,b"]
    df = spark.createDataFrame([(s,) for s in lines], "v string")
    assert [r[0] for r in df.select(field_count("v")).collect()] == [2, 0, 1, 3, 1, 3]


def test_cell_classes(spark):
    rows = [("1", {"mon_04": "x", "mon_05": " ", "mon_06": "1e2"}), ("2", {"mon_04": None, "mon_05": "", "mon_06": "NaN"})]
    df = export_frame(spark, rows)
    got = {r.column_name: (r.null_cells, r.empty_cells, r.bad_cells, r.number_cells)
           for r in cleaning.cell_classes(df, layout_from_columns(df.columns)).collect()}
    assert got["mon_04"] == (1, 0, 1, 0)
    assert got["mon_05"] == (0, 2, 0, 0)
    assert got["mon_06"] == (0, 0, 1, 1)
    assert got["mon_07"] == (0, 0, 0, 2)
