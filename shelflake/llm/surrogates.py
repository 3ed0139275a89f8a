"""Replace personal data and secrets by surrogates, with built-in SQL functions only.

One pattern finds the entities of a text: addresses, numbers, secrets after a keyword, and people with a
title or a known given name.  Such people are then also found by one of their names alone.  Surrogates
are drawn from a keyed hash of an entity's parts (each name of a person, the bare digits of a number),
so all forms of an entity agree in every document and run with the same key.  A surrogate keeps its
kind and format: digits stay digits, letters keep their case, punctuation stays, addresses stay valid,
and a name keeps its title, its gender where title or given name tell it, and its script.

All distinct parts are then checked: no two may share a surrogate, and none may equal a part that
occurs in the texts.  Those that clash draw again until none does.  Surrogates get longer with the
attempts, so there are enough of them even where a corpus holds nearly all values of a format.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflake.llm.common import read

MALE_TITLES = ["Mr", "Mister", "Sir", "Lord", "Herr", "Herrn", "Señor", "Sr", "Monsieur", "Signor", "господин"]
FEMALE_TITLES = ["Mrs", "Ms", "Miss", "Madam", "Lady", "Dame", "Frau", "Señora", "Señorita", "Sra", "Srta", "Madame", "Mademoiselle", "Mme",
                 "Mlle", "Signora", "госпожа"]
TITLES = [*MALE_TITLES, *FEMALE_TITLES, "Mx", "Dr", "Doctor", "Doktor", "Prof", "Professor", "Rev", "Reverend", "доктор", "профессор"]
#: Given names that show a person without a title.  Names that are also common words or places are left out.
MALE_GIVEN = """Aaron Adam Adrian Ahmed Alan Albert Alejandro Aleksandr Alessandro Alex Alexander Alexei Alfred Ali Andreas Andrei Andrew Anthony Antoine
Antonio Arthur Benjamin Bernard Bernd Boris Brian Bruno Carl Carlos Charles Christian Christoph Christopher Daniel David Dennis Dieter Dmitri
Dominik Donald Douglas Edward Emil Enrique Eric Erik Ernst Felix Fernando Francesco Francisco François Franz Frederick Friedrich Fritz Gary George
Georg Gerald Gerhard Giovanni Giuseppe Gregory Günter Hans Harold Heinrich Heinz Helmut Henri Henry Hermann Hugo Ian Igor Ivan Jacob Jacques Jakob
James Jan Jason Javier Jean Jeffrey Jeremy Jerry Jim Joachim Joe Johann Johannes John Jonas Jonathan Jorge José Joseph Joshua Juan Jürgen Karl Keith
Kenneth Kevin Klaus Kurt Larry Lars Laurent Leon Louis Luca Lucas Luis Lukas Manfred Manuel Marco Marcus Mario Markus Martin Mateo Matthew Matthias
Maurice Max Michael Michel Miguel Mike Mikhail Mohamed Mohammed Muhammad Nicholas Nicolas Nikolai Oleg Oliver Omar Oscar Otto Pablo Patrick Paul
Pavel Pedro Peter Philip Philippe Pierre Rafael Raymond Richard Robert Roberto Roger Roland Ronald Rudolf Samuel Scott Sebastian Sergei Simon Stefan
Stephan Stephen Steven Theodore Thomas Timothy Tobias Tom Tomas Uwe Viktor Vincent Vladimir Walter Werner Wilhelm William Wolfgang Yusuf
Александр Алексей Андрей Борис Виктор Владимир Дмитрий Иван Игорь Михаил Николай Олег Павел Пётр Сергей""".split()
FEMALE_GIVEN = """Agnes Alexandra Alice Alina Amanda Amy Ana Andrea Angela Anita Ann Anna Anne Annette Barbara Beatrice Birgit Brigitte Camille Carla
Carmen Carol Caroline Catherine Cécile Charlotte Chloe Christina Christine Claire Claudia Cynthia Daniela Deborah Debra Diana Diane Donna Dorothy
Elena Elisabeth Elizabeth Ella Ellen Emily Emma Erika Eva Evelyn Fatima Fiona Frances Françoise Gabriele Giulia Greta Hannah Heather Heidi Helen
Helga Ingrid Irene Irina Isabel Isabelle Jacqueline Jane Janet Jennifer Jessica Joan Johanna Joyce Judith Julia Julie Karen Karin Katharina Katherine
Kathleen Katrin Kimberly Klara Laura Lena Linda Lisa Lucia Lucy Magdalena Margaret Maria María Marie Marina Marta Martha Mary Megan Melissa Michelle
Monika Monique Nancy Natalia Natalie Nicole Nina Nora Olga Pamela Patricia Paula Petra Rachel Rebecca Renate Rosa Ruth Sabine Samantha Sandra Sara
Sarah Sharon Sofia Sophie Stephanie Susan Susanne Svetlana Sylvie Tatiana Teresa Theresa Ursula Valentina Vanessa Vera Wendy Yvonne
Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия""".split()
MALE_NAMES = ["Adam", "Boris", "Daniel", "Emil", "Felix", "Hugo", "Ivan", "Leon", "Martin", "Nikolas", "Oskar", "Pavel", "Robert",
              "Simon", "Viktor", "Tomas"]
FEMALE_NAMES = ["Alina", "Berta", "Diana", "Elena", "Flora", "Greta", "Irina", "Klara", "Lena", "Marina", "Nora", "Olga", "Paula",
                "Rosa", "Sonia", "Vera"]
SYLLABLES = ["ba", "be", "bo", "da", "de", "do", "ga", "go", "ka", "ke", "ko", "la", "le", "lo", "ma", "me"]
LATIN, CYRILLIC = "abdefgiklmnoprstuvzABDEFGIKLMNOPRSTUVZ", "абдефгиклмнопрстувзАБДЕФГИКЛМНОПРСТУВЗ"

#: Calling codes are 1, 7, these of two digits, or any of three.
CALLING_CODE = r"(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"
NAME = r"\p{Lu}(?:\p{Ll}++|['’]\p{Lu}\p{Ll}++)(?:['’-]?\p{Lu}\p{Ll}++)*+"
PARTICLES = r"(?:(?:von|van|der|den|de|del|della|di|da|la|le|zu|al|bin) ){0,3}+"


def one_of(names: list[str]) -> str:
    """A pattern for any of the names as a whole word, which looks only at those with the right first letter."""
    firsts = sorted({n[0] for n in names})
    return "(?:" + "|".join(f + "(?:" + "|".join(n[1:] for n in names if n[0] == f) + ")" for f in firsts) + r")(?![\p{L}\p{N}_])"


#: Known given names and initials, then a family name.
FULL_NAME = rf"{one_of(MALE_GIVEN + FEMALE_GIVEN)}(?:-{NAME})? (?:(?:{one_of(MALE_GIVEN + FEMALE_GIVEN)}|\p{{Lu}}\.) )*{PARTICLES}{NAME}"

PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "secret": r"(?<![\w.-])(?=[\w.-]++[\"']? ?[=:])(?i:[\w.-]*?(?:password|passwd|passphrase|pwd|secret|token|(?:api|access|private)[_-]?key)s?(?:[_.-][\w.-]*+|[0-9]++)?)"
              r"[\"']? ?[=:] ?(?:\"[^\"\n]{4,}+\"|'[^'\n]{4,}+'|[^\"'\s][^\"\s]{5,}+)",
    "access_key": r"\b(?:AKIA|ASIA)[A-Z0-9]{16}\b|\b(?:ghp_|sk-)[A-Za-z0-9]{20,}+",
    "iban": r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    "phone": r"(?:\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)|[0-9]{1,4})(?:[ .-]?[0-9]{2,4}){2,4}|00[1-9][0-9]{0,2}(?:[ .-][0-9]{2,4}){3,5}"
             r"|(?:1[ .-]?)?\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}|(?<![0-9.-])(?:1[ .-])?[0-9]{3}[ .-][0-9]{3}[ .-][0-9]{4}"
             r"|(?<![0-9.-])0(?:[1-9](?:[ .-][0-9]{2}){4}|[0-9]{2,4}[ -][0-9]{3,4}[ -][0-9]{3,4}))(?![0-9])",
    "address": r"(?<![0-9.])(?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?!\.?[0-9])",
    "social_security": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "card": r"(?<![0-9])[0-9]{4}(?:[ -]?[0-9]{4}){2}[ -]?[0-9]{1,7}(?![0-9])",
    "person": rf"\b(?:(?:(?:{'|'.join(TITLES)})\.? )++(?:{FULL_NAME}|{PARTICLES}{NAME}(?: \p{{Lu}}\.)?(?: {PARTICLES}{NAME})?)|{FULL_NAME})",
}
#: Entities start where no ASCII letter or digit stands before, and not at a small word that another word
#: follows.  Testing that first spares nearly all places of a text the patterns themselves.
START = r"(?<![A-Za-z0-9])(?![a-zß-ÿ]++[,.]?\s++[^=:\s])(?:"
ENTITY = START + "|".join(PATTERNS.values()) + ")"
#: What a number keeps, besides its separators, and what a secret or key starts with.
KEPT = {"secret": r"^[^=:]*[=:] ?[\"']?", "access_key": "^(?:A[KS]IA|ghp_|sk-)", "iban": "^[A-Z]{2}", "card": "^[0-9]", "social_security": "^[0-9]",
        "phone": rf"^(?:(?:\+|00){CALLING_CODE}[ .-]?|1[ .-]?(?=[(0-9]))?"}


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def pattern_of(text: Column) -> Column:
    """The pattern for the entities of one text: people named in full or with a title are also found by name alone."""
    people = F.filter(F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0)), lambda e: kind_of(e) == "person")
    alone = F.array_distinct(F.flatten(F.transform(people, lambda e: F.transform(F.filter(parts_of(e), lambda p: p != ""), lambda p: F.substring_index(p, " ", -1)))))
    return let(alone, lambda names: F.when(F.size(names) > 0, F.concat(
        F.lit(ENTITY[:-1] + "|(?:"), F.array_join(names, "|"), F.lit(r")(?![\p{L}\p{N}_]))"))).otherwise(F.lit(ENTITY)))


def kind_of(entity: Column) -> Column:
    """The first kind whose pattern an entity matches; a name alone is a person."""
    return F.coalesce(*(F.when(entity.rlike(f"^(?:{p})$"), F.lit(kind)) for kind, p in PATTERNS.items()), F.lit("person"))


def kept_start(entity: Column, kind: Column) -> Column:
    """The start of an entity that its surrogate keeps."""
    return F.coalesce(*(F.when(kind == k, F.regexp_extract(entity, p, 0)) for k, p in KEPT.items()), F.lit(""))


def parts_of(entity: Column) -> Column:
    """What surrogates are drawn for, as `kind value`, so that all forms of one entity share them.

    A person has one part for each word, empty for those that stay: titles and particles.  Family names
    are the last word; a given name alone counts as one if it is known.  Anything else is one part:
    numbers without separators, secrets without keyword and quotes.
    """
    def word(words: Column, w: Column, i: Column) -> Column:
        bare = F.rtrim(w, F.lit("."))
        known = w.isin(MALE_GIVEN + FEMALE_GIVEN)
        titles = F.transform(words, lambda t: F.rtrim(t, F.lit(".")))
        female = F.arrays_overlap(titles, F.lit(FEMALE_TITLES)) | ~F.arrays_overlap(titles, F.lit(MALE_TITLES)) & w.isin(FEMALE_GIVEN)
        family = (i == F.size(words) - 1) & ~((F.size(words) == 1) & known)
        return (F.when(bare.isin(TITLES) | w.rlike(r"^\p{Ll}|^\p{Lu}\.$"), "").when(family, F.concat(F.lit("family "), w))
                .otherwise(F.concat(F.when(female, "female ").otherwise("male "), w)))

    def other(kind: Column) -> Column:
        value = F.substr(entity, F.length(kept_start(entity, kind)) + 1)
        return F.array(F.concat(kind, F.lit(" "), F.when(kind.isin("iban", "phone", "card", "social_security"), F.regexp_replace(value, "[^A-Z0-9]", ""))
                                .when(kind == "secret", F.regexp_replace(value, "[\"']$", "")).otherwise(value)))

    return let(kind_of(entity), lambda kind: F.when(
        kind == "person", let(F.split(entity, " "), lambda words: F.transform(words, lambda w, i: word(words, w, i)))).otherwise(other(kind)))


#: Attempts at the same length before a number, secret or address of a mailbox gets one more sign for each.
SAME_LENGTH = 4


def draws(key: str, entity: Column, attempt: Column) -> Column:
    """128 hexadecimal digits that depend on the key, the entity and the attempt."""
    return F.sha2(F.concat_ws("\u0000", F.lit(key), attempt.cast("string"), entity), 512)


def draw(stream: Column, at: Column, choices: int) -> Column:
    """The number, below `choices`, that a stream of draws has at a place; places repeat after 62."""
    return (F.conv(F.substr(stream, (F.pmod(at, F.lit(62)) * 2 + 1).cast("int"), F.lit(4)), 16, 10).cast("int") % choices)


def same_format(text: Column, stream: Column) -> Column:
    """Each ASCII digit and letter replaced by another of its kind, all else kept."""
    def sign(c: Column, at: Column) -> Column:
        letter = draw(stream, at, 26)
        return (F.when(c.between("0", "9"), draw(stream, at, 10).cast("string"))
                .when(c.between("a", "z"), F.char(letter + 97)).when(c.between("A", "Z"), F.char(letter + 65)).otherwise(c))

    return F.array_join(F.transform(F.split(text, ""), sign), "")


def name(kind: Column, value: Column, stream: Column, attempt: Column) -> Column:
    """A family or given name in the script of `value`, longer with each attempt."""
    def some(choices: list[str], first: int, least: int, most: int, between: str) -> Column:
        drawn = F.transform(F.sequence(F.lit(first), F.least(F.lit(most), attempt + least) + (first - 1)),
                            lambda k: F.element_at(F.lit(choices), draw(stream, k, 16) + 1))
        return F.array_join(drawn, between)

    def given(names: list[str]) -> Column:
        return some(names, 0, 1, 10, "-")

    family = F.initcap(some(SYLLABLES, 1, 5, 15, ""))
    latin = F.when(kind == "family", family).when(kind == "female", given(FEMALE_NAMES)).otherwise(given(MALE_NAMES))
    return F.when(value.rlike(r"\p{IsCyrillic}"), F.translate(latin, LATIN, CYRILLIC)).otherwise(latin)


def surrogate(part: Column, key: str, attempt: Column) -> Column:
    """What stands in for a part (`kind value`) at the given attempt."""
    kind, value = F.substring_index(part, " ", 1), F.regexp_replace(part, "^[a-z_]+ ", "")
    more = F.repeat(F.lit("0"), F.greatest(attempt - SAME_LENGTH, F.lit(0)))

    def drawn(stream: Column) -> Column:
        octets = F.array_join(F.transform(F.split(value, r"\."), lambda _, i: (draw(stream, i, 254) + 1).cast("string")), ".")
        email = F.concat(same_format(F.concat(F.substring_index(value, "@", 1), more), stream), F.lit("@"),
                         F.substr(F.translate(draws(key, F.lower(F.substring_index(value, "@", -1)), F.lit(0)), "0123456789", "ghijklmnop"),
                                  F.lit(1), F.lit(8)), F.lit(".example"))
        return (F.when(kind == "email", email).when(kind == "address", octets)
                .when(kind.isin("family", "male", "female"), name(kind, value, stream, attempt)).otherwise(same_format(F.concat(value, more), stream)))

    return let(draws(key, F.when(kind == "email", F.lower(part)).otherwise(part), attempt), drawn)


def replaced(entity: Column, key: str, attempts: Column) -> Column:
    """An entity with surrogates for its parts, in its own format."""
    def new(part: Column) -> Column:
        return surrogate(part, key, F.coalesce(F.try_element_at(attempts, part), F.lit(0)))

    def spread(value: Column, signs: Column) -> Column:
        """`value` with its letters and digits taken from `signs` in turn; signs left over follow."""
        rest = F.substr(signs, F.length(F.regexp_replace(value, "[^A-Z0-9]", "")) + 1)
        return F.concat(F.array_join(F.transform(F.split(value, ""), lambda c, i: F.when(c.rlike("[A-Z0-9]"), F.substr(
            signs, F.length(F.regexp_replace(F.substr(value, F.lit(1), i + 1), "[^A-Z0-9]", "")), F.lit(1))).otherwise(c)), ""), rest)

    def other(kind: Column, part: Column) -> Column:
        start = kept_start(entity, kind)
        value = F.substr(entity, F.length(start) + 1)
        return F.concat(start, F.when(kind.isin("iban", "phone", "card", "social_security"), let(new(part), lambda signs: spread(value, signs)))
                        .when(kind == "secret", F.concat(new(part), F.regexp_extract(value, "[\"']$", 0))).otherwise(new(part)))

    def person(parts: Column) -> Column:
        def word(w: Column, part: Column) -> Column:
            initial = F.when(w.rlike(r"^\p{Lu}\.$"), F.concat(F.char(draw(draws(key, w, F.lit(0)), F.lit(0), 26) + 65), F.lit("."))).otherwise(w)
            return F.when(part == "", initial).otherwise(new(part))

        return F.array_join(F.zip_with(F.split(entity, " "), parts, word), " ")

    return let(parts_of(entity), lambda parts: let(kind_of(entity), lambda kind: F.when(kind == "person", person(parts)).otherwise(
        other(kind, F.element_at(parts, 1)))))


def parts_in(found: Column) -> Column:
    """All parts of the entities found in a text, one a row."""
    return F.explode(F.array_distinct(F.filter(F.flatten(F.transform(found, parts_of)), lambda p: p != ""))).alias("part")


def clashing_parts(found: DataFrame, key: str, rounds: int = 60) -> DataFrame | None:
    """`part, attempt` of those whose first surrogate is taken; None if there are none."""
    parts = found.select(parts_in(F.col("__found"))).distinct().checkpoint()
    chosen = parts.withColumn("attempt", F.lit(0))
    for turn in range(rounds):
        named = chosen.withColumn("name", F.concat(F.substring_index("part", " ", 1), F.lit(" "), surrogate(F.col("part"), key, F.col("attempt"))))
        owners = named.groupBy("name").agg(F.min_by("part", F.struct("attempt", "part")).alias("owner"), F.count(F.lit(1)).alias("n"))
        real = parts.select(F.col("part").alias("name"), F.lit(True).alias("real"))
        taken = owners.join(real, "name", "left").where("n > 1 or real")
        clashes = (named.join(taken, "name").where("real or part != owner").select("part").checkpoint())
        if clashes.isEmpty():
            return chosen.where("attempt > 0") if turn else None
        again = clashes.withColumn("again", F.lit(1))
        chosen = chosen.join(again, "part", "left").select("part", (F.col("attempt") + F.coalesce("again", F.lit(0))).alias("attempt")).checkpoint()
    raise RuntimeError(f"surrogates still clash after {rounds} rounds")


def replace_entities(docs: DataFrame, key: str) -> DataFrame:
    """`docs` with every entity in `text` replaced, and their number as `n_replaced`.

    All rows and other columns stay as they are; `n_replaced` takes the place of a column of that
    name.  A null text stays null with 0 replaced, and so does a text without entities.
    """
    found = docs.withColumn("__pattern", pattern_of(F.col("text"))).withColumn("__found", F.regexp_extract_all("text", F.col("__pattern"), F.lit(0)))
    clashes = clashing_parts(found, key)
    attempts = F.lit(None).cast("map<string, int>")
    if clashes is not None:
        of_documents = (found.select(F.col("doc_id").alias("__doc"), parts_in(F.col("__found"))).distinct().join(clashes, "part").groupBy("__doc")
                        .agg(F.map_from_entries(F.collect_list(F.struct("part", "attempt"))).alias("__attempts")))
        found = found.join(of_documents, F.col("doc_id").eqNullSafe(F.col("__doc")), "left")
        attempts = F.col("__attempts")
    new = F.transform("__found", lambda e: replaced(e, key, attempts))
    between = F.split("text", F.col("__pattern"), -1)
    text = F.array_join(F.zip_with(between, "__new", lambda part, e: F.concat(part, F.coalesce(e, F.lit("")))), "")
    n = F.coalesce(F.size("__found"), F.lit(0))
    return (found.withColumn("__new", F.when(F.size("__found") > 0, new))
            .withColumn("text", F.when(F.size("__found") > 0, text).otherwise(F.col("text")))
            .withColumn("n_replaced", F.greatest(n, F.lit(0))).drop("__pattern", "__found", "__new", "__doc", "__attempts"))


def documents_with_surrogates(spark: SparkSession, folder: str, key: str = "documents") -> DataFrame:
    """Every document of the folder with its personal data and secrets replaced."""
    return replace_entities(read(spark, folder, "documents"), key)
