"""Replacing personal data and credentials with surrogates of the same kind.

Only DataFrame functions are used. A surrogate follows from a secret key and the
entity itself, so the same person, number or address gets the same one
everywhere, however it is written. It keeps the look of the original: digits
and letters stay where they are, card numbers keep a valid check digit, and names
keep their script and gender. Every surrogate is checked against all others and
against all originals of its kind, and drawn again if it is taken.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.sources.star_store import checkpointed

MALE = ["Mr", "MR", "Herr", "HERR", "Monsieur", "MONSIEUR", "Señor", "SEÑOR", "Господин", "ГОСПОДИН", "Κύριος"]
FEMALE = ["Mrs", "MRS", "Ms", "Miss", "MISS", "Frau", "FRAU", "Madame", "MADAME", "Señora", "SEÑORA", "Госпожа",
          "ГОСПОЖА", "Κυρία"]
TITLES = "|".join([*MALE, *FEMALE, "Dr", "DR", "Prof", "PROF", "Professor", "PROFESSOR"])
PASSWORD = "password|passwd|passphrase|passcode|pwd"
TOKEN = "token|secret|api[_-]?key|access[_-]?key|secret[_-]?key|private[_-]?key|account[_-]?key"
# What stands between the name of a credential and its value, as in code, JSON, YAML and shell.
GIVEN = r"""["']?[ \t]*+(?:=>|:=|=|:)[ \t]*+"""
# Particles stay as they are. A title or a credential after a name is no part of it.
PARTICLES = "van|von|der|den|de|la|del|di|da|du|le|bin|al|el|ter|ten|zu"
NAME = (rf"(?!(?:{TITLES}|(?i:{PASSWORD}|{TOKEN}))\b)(?:\p{{Lu}}\.|\p{{Lu}}(?= \p{{Lu}})"
        r"|\p{Lu}(?:\p{L}++(?:['’-]\p{L}{2,})*+|(?:['’-]\p{L}{2,})++)(?![\w@]))")
PATTERNS = {
    "email": r"(?<![\w.+-])[\w.+-]{1,64}@[\w-]{1,63}(?:\.[\w-]{1,63}){1,8}",
    "secret": r"\b(?:AKIA|ASIA)[0-9A-Z]{16}\b"
              rf"|(?i:{PASSWORD}){GIVEN}"
              r"""(?:"(?=[^"\n]*[\p{L}0-9])[^"\n]++(?=")|'(?=[^'\n]*[\p{L}0-9])[^'\n]++(?=')"""
              r"""|(?=[^\s"']*[\p{L}0-9])(?=[^\s"']{6}|[^\s"']*[0-9])[^\s"']*[^\s"'.,;:!?)])"""
              rf"""|(?i:{TOKEN}){GIVEN}["']?(?=[\w+/=.~-]*[\p{{L}}0-9])[\w+/=.~-]{{16,}}""",
    "card": r"(?<![\d.+-])(?:[3-6]\d{3}(?:[ -]?\d{4}){3}|3[47]\d{2}[ -]?\d{6}[ -]?\d{5})(?!\d)",
    "ip": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "phone": r"(?<![\w+(])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]?\d{4}(?!\d)"
             r"|(?<![\w+(])\+\d{1,3}(?:[ .-]?\d{2,4}){3,5}(?!\d)",
    "person": rf"\b(?:{TITLES}|MS(?= \p{{Lu}}{{2}}))\b\.? (?:(?:{PARTICLES}) )*{NAME}(?: ?(?:(?:{PARTICLES}) )*{NAME})*",
}
ANY = "(?U)" + "|".join(PATTERNS.values())
# Words that may name a person again; the name of a credential is left for its own pattern.
MENTION = r"\b\p{Lu}\p{L}++(?<!(?i:password|passwd|passphrase|passcode|pwd|token|secret|key))(?![\w@])"
ANY_OR_MENTION = ANY + "|" + MENTION
VALUE_OF = rf"""^(?i:{PASSWORD}|{TOKEN}){GIVEN}["']?"""
TITLE = rf"(?U)^(?:{TITLES}|MS)\b\.? "
NAME_PART = rf"(?U)\b(?!(?:{PARTICLES})\b)\p{{L}}+"
# Syllables of made-up names, and the endings of given names by gender.
SYLLABLES = {"latin": "bar del fen gor hal jen kol lar min nor pel ros san tor vel wen".split(),
             "cyrillic": "бар вел гор дан жар зин кол лар мир нов пет рос сав тор фед яр".split(),
             "greek": "βαρ γελ δαν ζην θεο καλ λαρ μιν νικ παρ ροδ σαν τορ φιλ χαρ ψαλ".split()}
ENDINGS = {"latin": ("o", "a"), "cyrillic": ("ий", "ия"), "greek": ("ος", "α")}


def _stream(key: str, *parts: Column) -> Column:
    """64 hexadecimal digits that follow from the key and the parts."""
    return F.sha2(F.concat_ws("\u0000", F.lit(key), *[p.cast("string") for p in parts]), 256)


def _digits(stream: Column) -> Column:
    return F.translate(stream, "abcdef", "274953")


def _laid_out(shape: Column, letters: Column, digits: Column) -> Column:
    """``shape`` with its letters and digits taken from two streams, in place and case."""
    runs = F.regexp_extract_all(shape, F.lit(r"\p{Lu}+|[\p{L}&&[^\p{Lu}]]+|[0-9]+|[^\p{L}0-9]+"), F.lit(0))
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def add(done: Column, run: Column) -> Column:
        def part(stream: Column) -> Column:
            long = F.when(F.length(run) > 40, F.repeat(stream, (F.length(run) / 64 + 2).cast("int"))).otherwise(stream)
            return F.substr(long, done["at"] % 24 + 1, F.length(run))

        new = (F.when(run.rlike(r"^[0-9]"), part(digits))
               .when(run.rlike(r"^\p{Lu}"), F.upper(part(letters)))
               .when(run.rlike(r"^\p{L}"), part(letters)).otherwise(run))
        return F.struct(F.concat(done["out"], new).alias("out"),
                        (done["at"] + F.length(run)).alias("at"))

    return F.aggregate(runs, start, add)["out"]


def _with_check_digit(body: Column) -> Column:
    """``body`` and the digit that makes a card number of it valid."""
    each = F.transform(F.filter(F.split(F.reverse(body), ""), lambda d: d != ""),
                       lambda d, i: F.when(i % 2 == 0, d.cast("int") * 2 - F.when(d.cast("int") > 4, 9)
                                           .otherwise(0)).otherwise(d.cast("int")))
    total = F.aggregate(each, F.lit(0), lambda a, x: a + x)
    return F.concat(body, ((10 - total % 10) % 10).cast("string"))


def _name(kind: Column, stream: Column, tries: Column) -> Column:
    """A made-up name; ``kind`` is its script and m, f, n (either) or s (surname)."""
    def pick(options: list[str], at: Column) -> Column:
        return F.element_at(F.array(*map(F.lit, options)),
                            F.conv(F.substr(stream, at, F.lit(1)), 16, 10).cast("int") + 1)

    def made(script: str) -> Column:
        stem = F.array_join(F.transform(F.sequence(F.lit(1), tries + 3), lambda i: pick(SYLLABLES[script], i)), "")
        male, female = ENDINGS[script]
        return F.concat(stem, F.when(kind.endswith("-m"), male).when(kind.endswith("-f"), female)
                        .otherwise(""))

    return F.when(kind.startswith("cyrillic"), made("cyrillic")).when(
        kind.startswith("greek"), made("greek")).otherwise(made("latin"))


def _surrogate(key: str) -> Column:
    """The surrogate of ``norm``, an entity of ``kind`` in its plain form, at the given try.

    Later tries are longer, so short entities never run out of surrogates.
    """
    kind, norm, tries = F.col("kind"), F.col("norm"), F.col("tries")
    stream = _stream(key, kind, norm, tries)
    digits, letters = _digits(stream), F.translate(stream, "0123456789", "ghjkmnpqrs")
    name = _name(kind, stream, tries)
    more = F.substr(letters, F.lit(1), F.greatest(tries - 2, F.lit(0)))
    size = F.length(norm) + F.greatest(tries - 9, F.lit(0))
    octets = [(F.conv(F.substring(stream, i, 4), 16, 10).cast("int") % 254 + 1).cast("string")
              for i in (1, 5, 9, 13)]
    return (F.when(kind == "email", F.concat(_laid_out(F.regexp_replace(norm, r"\.[^.]*$", ""),
                                                       letters, digits), more, F.lit(".example")))
            .when(kind == "ip", F.concat_ws(".", *octets))
            .when(kind == "card", _with_check_digit(
                F.concat(F.substring(norm, 1, 1), F.substr(digits, F.lit(1), size - 2))))
            .when(kind.isin("phone", "ssn"), F.concat(
                F.translate(F.substring(digits, 1, 1), "01", "68"),
                F.substr(digits, F.lit(2), size - 1)))
            .when(kind == "secret", F.concat(F.regexp_extract(norm, "^(AKIA|ASIA|)", 1), _laid_out(
                F.regexp_replace(norm, "^(AKIA|ASIA)", ""), letters, digits), more))
            .when(kind.endswith("-i"), F.when(F.left(name, F.lit(1)) == norm, F.substring(name, 2, 1))
                  .otherwise(F.left(name, F.lit(1))))
            .otherwise(name))


def _parts(entity: Column) -> Column:
    """The parts of an entity that are replaced: kind and plain form of each.

    Names are replaced word by word, so that a person named in full and by
    surname alone stays the same person. Initials get another letter.
    """
    digits = F.regexp_replace(entity, "[^0-9]", "")
    plain = {"email": F.lower(entity), "phone": F.when(F.length(digits) > 10, F.right(digits, F.lit(10)))
             .otherwise(digits), "card": digits, "ssn": digits}
    one = reduce(lambda rest, kind: F.when(
        entity.rlike("(?U)^(?:" + PATTERNS[kind] + ")$"), F.array(F.struct(
            F.lit(kind).alias("kind"), plain.get(kind, entity).alias("norm")))).otherwise(rest),
        ["phone", "ssn", "ip", "card", "email"], F.array(F.struct(
            F.lit("secret").alias("kind"), F.regexp_replace(entity, VALUE_OF, "").alias("norm"))))
    name = F.regexp_replace(entity, TITLE, "")
    words = F.regexp_extract_all(name, F.lit(NAME_PART), F.lit(0))
    n_last = F.size(F.regexp_extract_all(F.substring_index(name, " ", -1), F.lit(NAME_PART), F.lit(0)))
    script = F.when(words[0].rlike(r"^\p{IsCyrillic}"), "cyrillic").when(
        words[0].rlike(r"^\p{IsGreek}"), "greek").otherwise("latin")
    title = F.regexp_extract(entity, r"^\p{L}+", 0)
    gender = F.when(title.isin(MALE), "-m").when(title.isin([*FEMALE, "MS"]), "-f").otherwise("-n")
    names = F.transform(words, lambda w, i: F.struct(
        F.concat(script, F.when(F.length(w) == 1, "-i").when(i >= F.size(words) - n_last, "-s").otherwise(gender))
        .alias("kind"), F.lower(w).alias("norm")))
    return F.when(entity.rlike("(?U)^(?:" + PATTERNS["person"] + ")$"), names).otherwise(one)


def _cased(old: Column, name: Column) -> Column:
    return F.when(old == F.upper(old), F.upper(name)).otherwise(F.initcap(name))


def _rewritten(entity: Column, new: Column) -> Column:
    """The entity as written, with the surrogates of its parts in their places."""
    title = F.regexp_extract(entity, TITLE, 0)
    name = F.regexp_replace(entity, TITLE, "")
    words = F.regexp_extract_all(name, F.lit(NAME_PART), F.lit(0))
    kind, plain = new[0]["kind"], new[0]["new"]
    n_digits = F.length(F.regexp_replace(entity, "[^0-9]", ""))
    n = n_digits - F.length(new[0]["norm"])
    # Digits before the plain form, such as a country code, stay.
    own = F.concat(F.substr(F.regexp_replace(entity, "[^0-9]", ""), F.lit(1), F.greatest(n, F.lit(0))), plain)
    groups = F.regexp_extract_all(entity, F.lit("[0-9]+|[^0-9]+"), F.lit(0))
    spread = F.aggregate(
        groups, F.struct(F.lit("").alias("out"), F.lit(0).alias("at")), lambda a, g: F.when(
            g.rlike("^[0-9]"), F.struct(F.concat(a["out"], F.substr(own, a["at"] + 1, F.length(g))).alias("out"),
                                        (a["at"] + F.length(g)).alias("at")))
        .otherwise(F.struct(F.concat(a["out"], g).alias("out"), a["at"].alias("at"))))["out"]
    return (F.when(kind.isin("phone", "card", "ssn"), F.concat(spread, F.substr(own, n_digits + 1, F.length(own))))
            .when(kind == "email", F.when(entity == F.upper(entity), F.upper(plain)).otherwise(plain))
            .when(kind == "ip", plain)
            .when(kind == "secret", F.concat(F.regexp_extract(entity, VALUE_OF, 0), plain))
            .otherwise(F.concat(title, F.array_join(F.zip_with(
                F.split(name, NAME_PART, -1), F.transform(new, lambda p, i: _cased(words[i], p["new"])),
                lambda gap, w: F.concat(gap, F.coalesce(w, F.lit("")))), ""))))


def _distinct_surrogates(parts: DataFrame, key: str) -> DataFrame:
    """(kind, norm, new): no two parts of a kind share a surrogate, none is an original."""
    table = parts.withColumn("tries", F.lit(0))
    originals = parts.select("kind", F.col("norm").alias("new"), F.lit(True).alias("real"))
    first = F.row_number().over(Window.partitionBy("kind", "new").orderBy("tries", "norm"))
    while True:
        table = checkpointed(table.withColumn("new", _surrogate(key))
                             .join(originals, ["kind", "new"], "left")
                             .withColumn("taken", F.col("real").isNotNull() | (first > 1)).drop("real"))
        if table.where("taken").isEmpty():
            return table.select("kind", "norm", "new")
        table = table.select("kind", "norm",
                             (F.col("tries") + F.col("taken").cast("int")).alias("tries"))


def _with_gender(each: DataFrame) -> DataFrame:
    """Given names after a title for either gender take the one they have elsewhere."""
    known = (each.where(F.col("kind").rlike("-[mf]$"))
             .groupBy(F.regexp_replace("kind", "-[mf]$", "-n").alias("kind"), "norm").agg(F.max("kind").alias("known")))
    return each.join(known, ["kind", "norm"], "left").select(
        "entity", "i", F.coalesce("known", "kind").alias("kind"), "norm")


def replace_personal_data(docs: DataFrame, key: str, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, text with surrogates, n_replaced.

    Replaced are e-mail addresses, phone, card and social security numbers, IP
    addresses, names after a title and their words wherever else the document
    has them, and credentials (access keys, passwords and tokens). Other text
    stays as it is. NULL texts stay NULL with nothing replaced; NULL ids and
    repeated rows pass through.
    """
    text = F.col(text_col)
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("hash"))
    named = F.col("text").rlike(rf"(?:{TITLES}|MS)\.? ")
    found = checkpointed(rows.select("doc_id", "hash", named.alias("named"), F.posexplode(
        F.when(named, F.regexp_extract_all("text", F.lit(ANY_OR_MENTION), F.lit(0)))
        .otherwise(F.regexp_extract_all("text", F.lit(ANY), F.lit(0)))).alias("at", "entity")).withColumn("mention", F.col("entity").rlike(r"^\p{L}+$")
                                           & ~F.col("entity").rlike("^(?:AKIA|ASIA)[A-Z]{16}$")))
    whole, mentions = found.where("not mention"), found.where("mention")
    entities = whole.select("entity").distinct().withColumn("parts", _parts(F.col("entity")))
    each = _with_gender(entities.select("entity", F.posexplode("parts").alias("i", "p")).select("entity", "i", "p.*"))
    parts, initial = each.select("kind", "norm").distinct(), F.col("kind").endswith("-i")
    new = _distinct_surrogates(parts.where(~initial), key).unionByName(
        parts.where(initial).withColumn("tries", F.lit(0)).select("kind", "norm", _surrogate(key).alias("new")))
    each = each.join(new, ["kind", "norm"])
    written = (each.groupBy("entity")
               .agg(F.array_sort(F.collect_list(F.struct("i", "kind", "norm", "new"))).alias("new"))
               .select("entity", _rewritten(F.col("entity"), F.col("new")).alias("written")))
    names = (whole.join(each.where(F.col("kind").rlike("-[mfns]$")), "entity")
             .groupBy(F.col("doc_id").alias("in_id"), F.col("hash").alias("in_hash"), "norm")
             .agg(F.min(F.struct("kind", "new"))["new"].alias("new")))
    again = mentions.join(names, F.col("doc_id").eqNullSafe(F.col("in_id")) & (F.col("hash") == F.col("in_hash"))
                          & (F.lower("entity") == F.col("norm")), "left").withColumn(
        "written", _cased(F.col("entity"), F.col("new")))
    columns = ["doc_id", "hash", "named", "at", F.coalesce("written", "entity").alias("written"),
               F.col("written").isNotNull().alias("replaced")]
    by_doc = (whole.join(written, "entity").select(*columns).unionByName(again.select(*columns))
              .groupBy(F.col("doc_id").alias("in_id"), F.col("hash").alias("in_hash"), F.col("named"))
              .agg(F.array_sort(F.collect_set(F.struct("at", "written", "replaced"))).alias("new")))
    gaps = F.when(F.col("named"), F.split("text", ANY_OR_MENTION, -1)).otherwise(F.split("text", ANY, -1))
    filled = F.array_join(F.flatten(F.zip_with(gaps, F.col("new.written"), lambda gap, w: F.array(
        gap, F.coalesce(w, F.lit(""))))), "")
    return rows.join(by_doc, F.col("doc_id").eqNullSafe(F.col("in_id"))
                     & (F.col("hash") == F.col("in_hash")), "left").select(
        "doc_id", F.when(F.col("new").isNull(), F.col("text")).otherwise(filled).alias("text"),
        F.coalesce(F.array_size(F.filter("new.replaced", lambda x: x)), F.lit(0)).cast("long").alias("n_replaced"))
