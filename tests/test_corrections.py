"""Contact corrections. Ids and addresses are made up for the tests."""

from feedwatch.operators.corrections import corrected_roster, rejected_corrections
from tests.helpers import roster_rows, rows


def test_last_correction_counts_and_unknown_ids_are_rejected(spark):
    roster = roster_rows(spark, [{"distributor_id": "A", "contact_email": " old "}, {"distributor_id": "A"}, {"distributor_id": "B", "contact_email": "b"}, {}])
    returned = spark.createDataFrame([("x", 2, "A", "first"), ("x", 10, "A", "last"), ("x", 11, "A", " "), ("x", 3, "B", None), ("y", 2, "a", "z"), ("y", 3, None, "z")],
                                     "source_file string, source_line int, distributor_id string, contact_email string")
    once = corrected_roster(roster, returned)
    assert rows(once.select("distributor_id", "contact_email", "previous_contact", "corrected")) == {
        ("A", "last", " old ", True): 1, ("A", "last", None, True): 1, ("B", "b", "b", False): 1, (None, None, None, False): 1}
    again = corrected_roster(once.select(*roster.columns), returned)
    assert rows(again.select("contact_email")) == rows(once.select("contact_email"))
    assert rows(rejected_corrections(roster, returned)) == {("y", 2, "a", "z"): 1, ("y", 3, None, "z"): 1}
