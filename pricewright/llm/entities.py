"""Finding personal data in text with patterns and a list of given names, in built-ins only."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    substr,
    substring,
    upper,
    when,
)

NamePools = Mapping[tuple[str, str], Sequence[str]]

# Common given names by script and gender.
GIVEN_NAMES: NamePools = {
    ("Latin", "female"): [
        "Alice",
        "Anna",
        "Camille",
        "Carmen",
        "Claire",
        "Elena",
        "Elizabeth",
        "Emily",
        "Emma",
        "Fatima",
        "Hannah",
        "Isabel",
        "Jane",
        "Jennifer",
        "Julia",
        "Laura",
        "Linda",
        "Lucía",
        "Maria",
        "Marie",
        "Mary",
        "Olivia",
        "Patricia",
        "Priya",
        "Sabine",
        "Sarah",
        "Sophie",
        "Susan",
    ],
    ("Latin", "male"): [
        "Ahmed",
        "Andrew",
        "Antonio",
        "Carlos",
        "Charles",
        "Daniel",
        "David",
        "François",
        "George",
        "Hans",
        "Jacques",
        "James",
        "John",
        "José",
        "Joseph",
        "Juan",
        "Jürgen",
        "Klaus",
        "Luis",
        "Michael",
        "Mohammed",
        "Paul",
        "Peter",
        "Pierre",
        "Richard",
        "Robert",
        "Thomas",
        "William",
    ],
    ("Cyrillic", "female"): [
        "Анна",
        "Екатерина",
        "Елена",
        "Ирина",
        "Мария",
        "Наталья",
        "Ольга",
        "Татьяна",
    ],
    ("Cyrillic", "male"): [
        "Александр",
        "Алексей",
        "Андрей",
        "Дмитрий",
        "Иван",
        "Михаил",
        "Павел",
        "Сергей",
    ],
    ("Greek", "female"): ["Βασιλική", "Γεωργία", "Ελένη", "Κατερίνα", "Μαρία", "Σοφία"],
    ("Greek", "male"): ["Γιάννης", "Γιώργος", "Δημήτρης", "Κώστας", "Νίκος", "Χρήστος"],
}
# Titles that announce a name, by the gender that they show.
TITLES = {
    "female": [
        "Mrs",
        "Ms",
        "Miss",
        "Frau",
        "Madame",
        "Mme",
        "Mlle",
        "Señora",
        "Sra",
        "Госпожа",
        "Κυρία",
        "Տիկին",
    ],
    "male": ["Mr", "Herr", "Monsieur", "Señor", "Господин", "Κύριος", "Պարոն"],
    "any": ["Dr", "Prof"],
}

_START = r"(?<![\p{LC}\d])"
_END = r"(?![\p{LC}\d])"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_KEY_PREFIX = r"(?:AKIA|gh[pousr]_|[sp]k_(?:live|test)_|sk-|xox[abp]-)"
_NAME = r"\p{Lu}\p{Ll}\p{LC}{0,30}+"
_FURTHER_NAME = rf"(?:(?:[ -]| \p{{Lu}}(?:\. |['’])){_NAME})"

# The formats of the entities that have one. Of two that match, the earlier counts.
FORMATS = {
    "email": r"[\p{LC}\d][\p{LC}\d._%+-]{0,63}+@(?:[\p{LC}\d-]{1,63}+\.){1,8}\p{LC}{2,24}",
    "secret": rf"{_KEY_PREFIX}[A-Za-z\d]{{16,256}}+|(?=\d{{0,31}}+[A-Fa-f])[A-Fa-f\d]{{32,256}}+",
    "iban": r"[A-Z]{2}\d{2}(?= ?[A-Z\d]{4} ?\d{4})(?: ?[A-Z\d]{4}){2,7}(?: ?\d{1,3})?",
    "card": r"(?<!\d\.)\d{4}(?:\d{11,12}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5})",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "ipv4": rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
    "phone": r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|\+\d(?:[ .-]?\d){7,13}",
}
# Kinds whose spaces and punctuation only group the characters and are no part of the value.
GROUPED_KINDS = ["iban", "card", "ssn", "phone"]
# Beginnings that identify nobody: a key's issuer and a number's country.
_PREFIXES = {"secret": f"^{_KEY_PREFIX}", "phone": r"^\+(?:\d{1,3}(?=\D)|[17]|\d\d)"}
# Every format has one of these early on, which rules out an ordinary word in a single step.
_FORMAT_PREFILTER = r"(?=[+(]|[\p{LC}]{0,64}+(?:[\d@_%+-]|\.\S)|AKIA|[A-Fa-f]{32})"
_FORMATTED_ENTITY = f"{_FORMAT_PREFILTER}(?:{'|'.join(FORMATS.values())})"


def _title_pattern(*genders: str) -> str:
    return rf"(?:(?:{'|'.join(title for gender in genders for title in TITLES[gender])})\.? )"


def _person_pattern(given_names: NamePools) -> str:
    """A title and a name, or a known given name and a further one. Group 1 holds the names."""
    known = [name for pool in given_names.values() for name in pool]
    if not all(name.isalpha() for name in known):
        raise ValueError("Given names must consist of letters.")
    titles = f"{_title_pattern(*TITLES)}{{1,3}}+"
    return rf"(?=\p{{Lu}})(?:{titles}|(?=(?:{'|'.join(known)}){_FURTHER_NAME}))({_NAME}{_FURTHER_NAME}{{0,2}})"


def has_entity(text: Column, given_names: NamePools) -> Column:
    return coalesce(
        text.rlike(
            f"{_START}(?:{_FORMATTED_ENTITY}|{_person_pattern(given_names)}){_END}"
        ),
        lit(False),
    )


def mention_pattern(text: Column, given_names: NamePools) -> Column:
    """A pattern for all mentions in this text: the formats, and each word of its persons' names.

    So once a text has introduced a person, a given or family name on its own is found as well.
    """
    persons = regexp_extract_all(
        text, lit(f"{_START}{_person_pattern(given_names)}{_END}"), 1
    )
    words = array_distinct(regexp_extract_all(array_join(persons, " "), lit(_NAME), 0))
    return concat(
        lit(f"{_START}(?:"),
        concat_ws("|", lit(_FORMATTED_ENTITY), words),
        lit(f"){_END}"),
    )


def extract_titled_given_names(text: Column, gender: str) -> Column:
    """The names that stand between a title of this gender and a further name."""
    titles = f"{_title_pattern(gender)}{_title_pattern('any')}{{0,2}}+"
    return regexp_extract_all(
        text, lit(rf"(?=\p{{Lu}}){_START}{titles}({_NAME})(?!-){_FURTHER_NAME}"), 1
    )


def classify_mention(mention: Column, given_names: NamePools) -> Column:
    """A key of ``FORMATS``, ``given_name`` for a listed one, or ``name`` for any other."""
    formatted = [
        when(mention.rlike(f"^(?:{form})$"), lit(kind))
        for kind, form in FORMATS.items()
    ]
    known = mention.isin([name for pool in given_names.values() for name in pool])
    return coalesce(*formatted, when(known, "given_name").otherwise("name"))


def extract_prefix(mention: Column, kind: Column) -> Column:
    found = [
        when(kind == name, regexp_extract(mention, form, 0))
        for name, form in _PREFIXES.items()
    ]
    return coalesce(*found, lit(""))


def canonicalize(body: Column, kind: Column) -> Column:
    """What all spellings of an entity have in common; ``body`` is a mention less its prefix."""
    return lower(
        when(kind.isin(GROUPED_KINDS), regexp_replace(body, r"\W", "")).otherwise(body)
    )


def restore_formatting(value: Column, body: Column, kind: Column) -> Column:
    """The inverse of ``canonical``: write ``value`` with the capitals and grouping of ``body``."""

    def write(state: Column, model: Column) -> Column:
        letter = substring(state["left"], 1, 1)
        cased = when(model != lower(model), upper(letter)).otherwise(letter)
        groups = kind.isin(GROUPED_KINDS) & model.rlike(r"\W")
        return struct(
            concat(state["done"], when(groups, model).otherwise(cased)).alias("done"),
            substr(state["left"], when(groups, 1).otherwise(2)).alias("left"),
        )

    start = struct(lit("").alias("done"), value.alias("left"))
    return aggregate(
        split(body, ""),
        start,
        write,
        lambda state: concat(state["done"], state["left"]),
    )
