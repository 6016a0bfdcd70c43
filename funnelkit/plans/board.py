"""Display outputs of a report day: scorecard, leaderboards, digest, cells, status.

Everything here runs on aggregated rows (one per area or branch), so the
windows and one-row aggregates below stay small however large the order
table grows. Measures stay numeric until this layer formats them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.functions.clock import ReportClock
from funnelkit.functions.display import leaderboard_line, podium_marker, row_kind, status_band
from funnelkit.functions.numbers import number_text, percent_text
from funnelkit.spec import MILESTONES

SCORECARD_VALUES = [
    "target_io", "io_alt", "io_core", "io_total", "io_pct",
    "target_re", "re_alt", "re_core", "re_total", "re_pct",
    "target_ps", "ps_alt", "ps_core", "ps_total", "ps_pct", "ps_io", "ps_re",
]
# Column headers of the long-form scorecard, in column order.
SCORECARD_HEADERS = [
    "IO Target", "IO Alt", "IO Core", "IO Total", "IO %Ach",
    "RE Target", "RE Alt", "RE Core", "RE Total", "RE %Ach",
    "PS Target", "PS Alt", "PS Core", "PS Total", "PS %Ach", "PS/IO", "PS/RE",
]


def _counts_text(m: str) -> list[Column]:
    return [
        F.col(f"{m}_alt").cast("string").alias(f"{m}_alt"),
        F.col(f"{m}_core").cast("string").alias(f"{m}_core"),
        F.col(m).cast("string").alias(f"{m}_total"),
    ]


def _level_rows(gated: DataFrame, part_cols: list[str]) -> DataFrame:
    """Branch and area rows: gated target, counts, SQL attainment with '%', ratio texts."""
    def pct(m):
        return F.concat(number_text(F.col(f"pct_{m}")), F.lit("%"))
    is_branch = F.col("level") == "branch"
    return gated.select(
        *part_cols, F.when(is_branch, F.lit(2)).otherwise(F.lit(4)).alias("_sec"), F.col("row_no").alias("_sub"),
        F.col("level").alias("section"), F.col("name").alias("territory"),
        number_text("target_io").alias("target_io"), *_counts_text("io"), pct("io").alias("io_pct"),
        number_text("target_re").alias("target_re"), *_counts_text("re"),
        percent_text(F.col("re"), F.col("target_re")).alias("re_pct"),
        number_text("target_ps").alias("target_ps"), *_counts_text("ps"), pct("ps").alias("ps_pct"),
        percent_text(F.col("ps"), F.col("io")).alias("ps_io"),
        percent_text(F.col("ps"), F.col("re")).alias("ps_re"),
    )


def _total_and_dividers(total: DataFrame, label: str, part_cols: list[str]) -> DataFrame:
    """The total row and the two section dividers of each part, from its one-row total in a single select."""
    total_cells = [c for m in MILESTONES for c in (
        number_text(f"target_{m}"), *[x for x in _counts_text(m)],
        percent_text(F.col(f"{m}_core"), F.col(f"target_{m}")))]
    total_cells += [percent_text(F.col("ps"), F.col("io")), percent_text(F.col("ps"), F.col("re"))]

    def row(sec, section, territory, cells):
        return F.struct(F.lit(sec).alias("_sec"), F.lit(0).alias("_sub"), F.lit(section).alias("section"),
                        F.lit(territory).alias("territory"),
                        *[c.alias(name) for c, name in zip(cells, SCORECARD_VALUES)])
    blank = [F.lit("")] * len(SCORECARD_VALUES)
    rows = F.array(row(0, "total", label, total_cells), row(1, "divider", "BRANCH", blank),
                   row(3, "divider", "WOK", blank))
    return total.select(*part_cols, F.explode(rows).alias("r")).select(*part_cols, "r.*")


def scorecard(gated: DataFrame, total: DataFrame, label: str, part_cols: list[str] | None = None) -> DataFrame:
    """Total row, 'BRANCH' divider, branch rows, 'WOK' divider, area rows, as text; one card per part."""
    part_cols = list(part_cols or [])
    rows = _total_and_dividers(total, label, part_cols).unionByName(_level_rows(gated, part_cols))
    w = Window.partitionBy(*part_cols).orderBy("_sec", "_sub")
    return rows.select(*part_cols, F.row_number().over(w).alias("row_no"), "section", "territory", *SCORECARD_VALUES)


def leaderboards(gated: DataFrame, part_cols: list[str] | None = None) -> DataFrame:
    """Boards per part and (level, milestone io/ps) with positions 1..n, medals and display lines.

    PS boards sort by PS attainment, then report order; IO boards by IO
    attainment, then PS attainment, then report order.
    """
    part_cols = list(part_cols or [])
    entries = F.array(
        F.struct(F.lit("io").alias("milestone"), F.col("target_io").alias("target"),
                 F.col("io").alias("actual"), F.col("pct_io").alias("pct"), F.col("pct_ps").alias("tie")),
        F.struct(F.lit("ps").alias("milestone"), F.col("target_ps").alias("target"),
                 F.col("ps").alias("actual"), F.col("pct_ps").alias("pct"), F.lit(0.0).alias("tie")),
    )
    flat = gated.select(*part_cols, "level", "name", "row_no", F.explode(entries).alias("b")).select(
        *part_cols, "level", "name", "row_no", "b.*")
    w = Window.partitionBy(*part_cols, "level", "milestone").orderBy(
        F.col("pct").desc(), F.col("tie").desc(), F.col("row_no").asc())
    ranked = flat.withColumn("position", F.row_number().over(w))
    marker = podium_marker(F.col("position"))
    return ranked.select(
        *part_cols, "level", "milestone", "position", "name", marker.alias("marker"), "target", "actual", "pct",
        leaderboard_line(marker, F.col("name"), F.col("target"), F.col("actual"), F.col("pct")).alias("line"),
    )


def _join_lines(kind: str) -> Column:
    """The kind's lines joined by newlines in position order; '' when there are none."""
    return F.coalesce(F.expr(
        f"listagg(line, '\\n') WITHIN GROUP (ORDER BY position) FILTER (WHERE kind = '{kind}')"), F.lit(""))


def digest(boards: DataFrame, headline: DataFrame, clock: ReportClock, label: str) -> DataFrame:
    """One text row per run: title, headlines, conversion and the four boards."""
    state = "Closing" if clock.closing else f"as of {clock.label.strftime('%H:%M')}"
    texts = digest_texts(boards, headline, F.lit(f"Order funnel of {clock.report_date.isoformat()}, {state}"), label)
    return texts.select(F.lit(clock.report_date).alias("report_date"), F.lit(clock.closing).alias("closing"), "*")


def digest_texts(boards: DataFrame, headline: DataFrame, title: Column, label: str, part_cols: list[str] | None = None) -> DataFrame:
    """The texts of one digest per part; `title` may use the part columns.

    Boards and headline texts are stacked into one (kind, position, line) frame
    and folded by a single aggregate, so the row always exists, even with no
    report rows.
    """
    part_cols = list(part_cols or [])
    board_lines = boards.select(
        *part_cols,
        F.concat(F.col("milestone"), F.lit("_"), F.col("level"), F.lit("_board")).alias("kind"),
        "position", "line")
    att = {m: F.coalesce(F.concat(number_text(F.col(f"{m}_attainment")), F.lit("%")), F.lit("n/a"))
           for m in ("io", "ps")}
    row = lambda kind, text: F.struct(F.lit(kind).alias("kind"), F.lit(0).alias("position"), text.alias("line"))
    reached = lambda m, what: F.concat(
        F.lit(f"{label}: "), F.col(f"total_{m}").cast("string"), F.lit(f" orders {what}, target "),
        F.coalesce(number_text(f"target_{m}"), F.lit("none")), F.lit(", reached "), att[m])
    head = headline.select(*part_cols, F.array(
        row("io_headline", reached("io", "entered")), row("ps_headline", reached("ps", "in service")),
        row("conversion", F.concat(F.lit("In service per order entered: "), F.coalesce(
            F.concat(F.format_string("%.2f", F.col("ps_per_io")), F.lit("%")), F.lit("n/a")))),
    ).alias("h")).select(*part_cols, F.explode("h").alias("h")).select(*part_cols, "h.*")
    kinds = ["io_headline", "ps_headline", "conversion",
             "io_branch_board", "io_area_board", "ps_branch_board", "ps_area_board"]
    folded = board_lines.unionByName(head).groupBy(*part_cols).agg(*[_join_lines(k).alias(k) for k in kinds])
    sections = [title, F.col("io_headline"), F.col("ps_headline"), F.col("conversion")]
    for level, plural in (("branch", "Branches"), ("area", "Areas")):
        for milestone, what in (("io", "orders entered"), ("ps", "orders in service")):
            sections.append(F.concat(F.lit(f"{plural} by {what} (target | actual | share)\n"), F.col(f"{milestone}_{level}_board")))
    message = F.concat_ws("\n\n", *sections)
    return folded.select(
        *part_cols, title.alias("title"), "io_headline", "ps_headline", "conversion",
        "io_branch_board", "io_area_board", "ps_branch_board", "ps_area_board", message.alias("message"),
    )


def scorecard_cells(card: DataFrame, part_cols: list[str] | None = None) -> DataFrame:
    """The scorecard in long form: one cell per row and value column, with band and row kind."""
    part_cols = list(part_cols or [])
    def grp(no):
        return "IO" if no <= 5 else "RE" if no <= 10 else "PS"
    cells = F.array(*[
        F.struct(F.lit(no).alias("col_no"), F.lit(grp(no)).alias("grp"), F.lit(header).alias("header"),
                 F.col(name).alias("value"))
        for no, (name, header) in enumerate(zip(SCORECARD_VALUES, SCORECARD_HEADERS), 1)])
    long = card.select(*part_cols, "row_no", "territory", F.explode(cells).alias("c")).select(*part_cols, "row_no", "territory", "c.*")
    return long.select(
        *part_cols, "row_no", "territory", row_kind(F.col("territory")).alias("row_kind"), "col_no", "grp", "header",
        "value", status_band(F.col("value")).alias("band"))


def three_header_levels(cells: DataFrame) -> DataFrame:
    """Scorecard cells with their column headers on three levels: milestone, kind of value, products counted."""
    kind = ["Target", "Sales", "Sales", "Sales", "%Ach"] * 3 + ["%Ach", "%Ach"]
    products = ["core", "alt", "core", "total", "core"] * 3 + ["PS/IO", "PS/RE"]
    named = [F.element_at(F.array(*map(F.lit, names)), F.col("col_no")).alias(f"header_{level}")
             for level, names in ((2, kind), (3, products))]
    return cells.select("*", F.col("grp").alias("header_1"), *named).drop("grp", "header")


def report_status(area: DataFrame, branch: DataFrame, day) -> DataFrame:
    """Row counts of both reports and 'no_data' when either is empty, in one aggregate."""
    tagged = area.select(F.lit("area").alias("lv")).unionByName(branch.select(F.lit("branch").alias("lv")))
    counts = tagged.groupBy().agg(
        F.count(F.when(F.col("lv") == "area", 1)).alias("area_rows"),
        F.count(F.when(F.col("lv") == "branch", 1)).alias("branch_rows"))
    return counts.select(
        F.lit(day).alias("report_date"), "area_rows", "branch_rows",
        F.when((F.col("area_rows") == 0) | (F.col("branch_rows") == 0), F.lit("no_data"))
        .otherwise(F.lit("ok")).alias("status"))
