"""BMI bands at every cut-off and file routing rules, on small hand-built tables."""

from __future__ import annotations

from tabula.operators.banding import bmi_risk, classify_bmi, score_bmi
from tabula.operators.routing import missing_folders, route_files


def test_bmi_bands_on_both_sides_of_each_cutoff(spark):
    # Made-up people, all 70 inches tall, weights straddling the cut-offs.
    weights = [128, 129, 173, 174, 208, 209, 243, 244, 278, 279, 0]
    people = spark.createDataFrame([(f"P{w}", w, 70) for w in weights] + [("Zero height", 150, 0), (None, 150, 70)],
                                   "name string, weight_lb int, height_in int")
    rows = {r.name: r for r in bmi_risk(classify_bmi(score_bmi(people))).collect()}
    expected = ["underweight", "normal weight", "normal weight", "overweight", "overweight", "obese", "obese",
                "severely obese", "severely obese", "morbidly obese", "invalid"]
    assert [rows[f"P{w}"].band for w in weights] == expected
    assert rows["Zero height"].bmi is None and rows["Zero height"].band == "invalid"
    assert rows["P129"].message == "P129, you are normal weight." and rows["P0"].message == "Enter valid input"
    assert rows["P279"].risk == "Extremely High" and rows["P128"].risk == "Minimal" and rows["P0"].risk is None
    assert abs(rows["P128"].bmi - 703 * 128 / 4900) < 1e-12
    nameless = [r for r in rows.values() if r.name is None][0]
    assert nameless.message is None


def test_route_files(spark):
    manifest = spark.createDataFrame(
        [(1, "d", "a.pdf"), (2, "e", "a.pdf"), (3, "d", "a.PDF"), (4, "d", "a.txt"), (5, "d", "a.pdf.bak"),
         (6, "d", "a.docx.pdf"), (7, "f", "a.docx.pdf"), (8, "d", "b.pptx")],
        "id long, dir string, name string",
    )
    existing = spark.createDataFrame([("e/PDF Files/a.pdf",), ("f/Word Files/a.docx.pdf",)], "path string")
    plan = {r.id: (r.folder, r.action) for r in route_files(manifest, existing, key="id").collect()}
    assert plan == {1: ("PDF Files", "move"), 2: (None, "stay"), 3: (None, "stay"), 4: (None, "stay"),
                    5: ("PDF Files", "move"), 6: ("Word Files", "move"), 7: ("PDF Files", "move"),
                    8: ("PowerPoint Files", "move")}


def test_missing_folders(spark):
    manifest = spark.createDataFrame([("d", "a.pdf"), ("e", "b.txt")], "dir string, name string")
    existing = spark.createDataFrame([("d/PDF Files/x.pdf",), ("d/Word Files",), ("e/PDF Filesx/y",)], "path string")
    got = sorted(tuple(r) for r in missing_folders(manifest, existing).collect())
    # A folder exists when it is listed itself, or through a file inside it.
    assert got == [("d", "PowerPoint Files"), ("e", "PDF Files"), ("e", "PowerPoint Files"), ("e", "Word Files")]
