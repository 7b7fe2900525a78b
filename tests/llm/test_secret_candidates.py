"""Which parts of a text the secret scan hands to its forest."""

from pyspark.sql import functions as F

from verdant.llm import secrets
from verdant.llm.spans import matches


def test_assigned_values_are_candidates_whatever_their_characters(spark):
    # Made-up credentials in shapes that a search for long runs with digits misses.
    texts = {
        'password = "Tr0ub4dor&3"': ["Tr0ub4dor&3"],
        "the app password: abcdefghijklmnop, now": ["abcdefghijklmnop"],
        "{'db_passwd': 'a b\\'c!'}": ["a b\\'c!"],
        "?token=x!y@z&user=me": ["x!y@z"],
        "aws_secret_access_key=abcd/EFGH+ijkl/MNOP+qrst": ["abcd/EFGH+ijkl/MNOP+qrst"],
        "Authorization: Bearer a.b-c": ["a.b-c"],
        "key AbCdEfGhIjKlMnOpQrSt== end": ["AbCdEfGhIjKlMnOpQrSt=="],
        "the author: me, and no password here": [],
        'password = ""': [],
        "token=" + "ab,;)" * 20_000: ["ab,;)" * 19_999 + "ab"],
    }
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", matches(F.col("text"), secrets.CANDIDATE, 40)["found"].alias("found")).collect()
    assert {r["text"][:80]: r["found"] for r in rows} == {t[:80]: found for t, found in texts.items()}
