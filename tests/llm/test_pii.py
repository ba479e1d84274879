import re

from tessera.llm.pii import pseudonymise

# Made-up personal data in reserved ranges and test numbers.
TEXTS = {
    1: "card 4111 1111 1111 1111 or 4111111111111111, not 4111111111111112",
    2: "call +1 (212) 555-0100 or (212) 555-0100!",
    3: "from 192.0.2.17, not 999.1.1.1 or version 1.2.3.4.5",
    4: "ann.b-9@mail.example.com, born 1985-02-28 or 28.02.1985, not 2001-02-30",
    5: None,
    6: "",
    7: "nothing personal: 12 apples, 3.5 km",
    8: "again 4111111111111111 and ann.b-9@mail.example.com",
}


def test_values_change_within_their_format(spark, make_docs):
    docs = make_docs([*TEXTS.items(), (7, TEXTS[7]), (None, TEXTS[2])])
    result = pseudonymise(docs, "key")
    assert result.columns == docs.columns and result.count() == len(TEXTS) + 2
    got = {row["doc_id"]: row["text"] for row in result.where("doc_id is not null").collect()}
    assert got[5] is None and got[6] == "" and got[7] == TEXTS[7]
    spaced, solid, wrong = re.findall(r"\d{4} \d{4} \d{4} \d{4}|\d{16}", got[1])
    assert spaced.replace(" ", "") == solid != "4111111111111111" and wrong == "4111111111111112"
    assert spark.sql(f"select luhn_check('{solid}')").first()[0]
    assert re.fullmatch(r"call \+1 \(\d{3}\) \d{3}-\d{4} or \(\d{3}\) \d{3}-\d{4}!", got[2]) and "555-0100" not in got[2]
    address = re.fullmatch(r"from (\d+)\.(\d+)\.(\d+)\.(\d+), not 999\.1\.1\.1 or version 1\.2\.3\.4\.5", got[3])
    assert address and all(int(part) < 256 for part in address.groups()) and "192.0.2.17" not in got[3]
    mail, iso, dotted = re.fullmatch(
        r"(\w{3}\.\w-\d@\w{4}\.\w{7}\.com), born (19\d\d-\d\d-\d\d) or (\d\d\.\d\d\.19\d\d), not 2001-02-30", got[4]).groups()
    assert iso == "-".join(reversed(dotted.split("."))) != "1985-02-28"
    assert got[8] == f"again {solid} and {mail}"


def test_permutation_is_one_to_one_and_depends_on_the_key(make_docs):
    days = make_docs({at: f"1999-{at // 28 + 1:02d}-{at % 28 + 1:02d}" for at in range(330)})
    one, two = ({row["text"] for row in pseudonymise(days, key).collect()} for key in ("a", "b"))
    assert len(one) == len(two) == 330 and one != two


def test_slash_dates_and_more_card_forms(spark, make_docs):
    # Made-up dates and test numbers of card issuers.
    texts = {1: "28/02/1985", 2: "28.02.1985", 3: "02/28/1985", 4: "02/29/1996", 5: "31/02/1985", 6: "3782 822463 10005",
             7: "378282246310005", 8: "No.4111111111111111", 9: "No-4111111111111111", 10: "4111111111111111",
             11: "1.4111111111111111", 12: "28-02-1985", 13: "13/13/1985", 14: "IP.192.0.2.17"}
    got = {row["doc_id"]: row["text"] for row in pseudonymise(make_docs(texts), "key").collect()}
    assert {at for at in texts if got[at] == texts[at]} == {5, 11, 13}
    assert re.fullmatch(r"\d\d/\d\d/19\d\d", got[1]) and got[1].replace("/", ".") == got[2] == got[12].replace("-", ".")
    assert re.fullmatch(r"(0[1-9]|1[0-2])/(1[3-9]|2\d|3[01])/19\d\d", got[3]) and re.fullmatch(r"02/29/19\d\d", got[4])
    assert re.fullmatch(r"\d{4} \d{6} \d{5}", got[6]) and got[6].replace(" ", "") == got[7]
    assert got[8][3:] == got[9][3:] == got[10]


def test_month_first_dates_stay_different(make_docs):
    dates = [f"{month:02d}/{day}/{year}" for year in (1999, 2000) for month in range(1, 13) for day in range(13, 29)]
    dates += [f"02/29/{year}" for year in range(2000, 2100, 4)]
    got = {row["text"] for row in pseudonymise(make_docs(dict(enumerate(dates))), "key").collect()}
    assert len(got) == len(dates)
