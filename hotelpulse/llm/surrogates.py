"""Replace personal data by surrogates of the same kind and form.

Addresses, numbers, secrets and titled names are found by pattern, and further mentions of a name by
the titled one in the same text. Each distinct entity gets one
surrogate, derived from it with a secret key, so every mention of it, in any document and any
spelling, changes alike. Surrogates keep the entity's format, script, letter case and gender. All
surrogates are checked against each other and against the real entities; on a collision, the
entity draws again. Only Spark's own functions touch the texts.
"""

from __future__ import annotations

from secrets import token_hex

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hotelpulse import workspace
from hotelpulse.llm import common

MOST_DRAWS = 50

FEMALE_TITLES = "Mrs|Ms|Miss|Frau|Mme|Madame|Señora|Signora|г-жа|Госпожа"
MALE_TITLES = "Mr|Herr|Monsieur|Señor|Signor|г-н|Господин"
TITLES = f"{FEMALE_TITLES}|{MALE_TITLES}|Dr|Prof"

#: How each kind of entity looks. The first that fits counts.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]+@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
    "secret": r"(?<![\p{L}\p{N}])(?:[0-9a-f]{32,128}|[0-9A-F]{32,128})(?![\p{L}\p{N}])",
    "address": r"(?<![\p{N}.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?!\.?[0-9])",
    "address6": r"(?<![\p{L}\p{N}:])(?=[0-9a-fA-F:]*[0-9])(?:(?:[0-9a-fA-F]{1,4}:){7}[0-9a-fA-F]{1,4}|(?:[0-9a-fA-F]{1,4}:){1,6}(?::[0-9a-fA-F]{1,4}){1,6})(?![\p{L}\p{N}:])",
    "account": r"(?<![\p{L}\p{N}])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\p{N}])",
    # With a country code; in pairs of digits; with an area code that starts with 0; and as 3-3-4.
    "phone": r"\+(?=(?:[ .()-]*[0-9]){8,15}(?![0-9]))[0-9]{1,3}(?:[ .-]?(?:\([0-9]{1,4}\)|[0-9]{1,4})){2,6}(?![0-9])"
    r"|(?<![\p{N}.-])0[0-9](?:[ .-][0-9]{2}){4}(?![\p{N}-])"
    r"|(?<![\p{N}.-])(?=(?:[ /-]?[0-9]){9,12}(?![0-9]))0[0-9]{1,4}[ /-][0-9]{3,8}(?:[ -][0-9]{3,5})?(?![\p{N}-])"
    r"|(?<![\p{N}-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
    "card": r"(?<![0-9])[0-9]{4}(?:[ -]?[0-9]{4}){2}[ -]?[0-9]{1,7}(?![0-9])",
    "number": r"(?<![\p{N}-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\p{N}-])",
    "name": rf"(?<!\p{{L}})(?:{TITLES})\.? \p{{Lu}}[\p{{L}}'’-]+(?: \p{{Lu}}[\p{{L}}'’-]+)?",
}
_ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
#: Entities known by their digits, which keep their letters and separators.
NUMBERS = ("phone", "card", "number", "account")
#: What a text with an entity has in any case; quick to look for.
_HINT = rf"@|[0-9]{{3}}|[0-9]\.[0-9]+\.[0-9]|[0-9][ .-][0-9]{{2}}[ .-][0-9]{{2}}[ .-]|[0-9a-fA-F]::[0-9a-fA-F]|(?:{TITLES})\.? \p{{Lu}}"

FIRST_NAMES = {
    "latin female": "Alma Bianca Carla Dora Edith Flora Greta Helen Irma Judith Karen Lydia Marta Nora Olga Paula Rita Sonia Tessa Vera".split(),
    "latin male": "Adam Bruno Carl David Emil Felix Georg Henry Ivan Jonas Kevin Louis Martin Niels Oscar Peter Ralph Simon Thomas Victor".split(),
    "cyrillic female": "Алла Вера Дарья Елена Жанна Зоя Инна Лидия Марина Нина Ольга Полина Раиса Софья Тамара Юлия".split(),
    "cyrillic male": "Антон Борис Виктор Глеб Денис Егор Иван Кирилл Леонид Максим Никита Олег Павел Роман Степан Фёдор".split(),
}
SYLLABLES = {
    "latin": "ba be bo da de do fa fe ga go ha he ka ke ko la le lo ma me mo na ne no pa pe ra re ro sa se ta".split(),
    "cyrillic": "ба бе бо ва ве да де до га го жа за зе ка ке ко ла ле ло ма ме мо на не но па пе ра ре ро са та".split(),
}


def kind_of(entity: Column) -> Column:
    """Which pattern an entity fits."""
    out = F.lit(None).cast("string")
    for kind, pattern in reversed(PATTERNS.items()):
        out = F.when(entity.rlike(f"^(?:{pattern})$"), F.lit(kind)).otherwise(out)
    return out


def _name(entity: Column) -> Column:
    return F.regexp_replace(entity, rf"^(?:{TITLES})\.? ", "")


def identity(kind: Column, entity: Column) -> Column:
    """What all spellings of an entity have in common: the digits of a number, the lower-case
    letters of an address, a name without its title."""
    digits = F.regexp_replace(entity, "[^0-9]", "")
    return F.when(kind.isin(*NUMBERS), digits).when(kind == "name", F.lower(_name(entity))).otherwise(F.lower(entity))


def _chosen(values: list[str], digest: Column, at: int) -> Column:
    """One of the values, by three hexadecimal digits of a digest."""
    return F.element_at(F.array(*map(F.lit, values)), F.conv(F.substring(digest, at, 3), 16, 10).cast("int") % len(values) + 1)


def surrogate(key: str, kind: Column, known: Column, gender: Column, draw: Column) -> Column:
    """The surrogate of an identity at its n-th draw, in its common spelling."""
    keyed = lambda *of: F.sha2(F.concat_ws("\x1f", F.lit(key), kind, *of, draw.cast("string")), 512)
    digest = keyed(known)
    digits = F.translate(digest, "abcdef", "274905")
    # Country codes and card networks stay.
    head = F.when(kind == "number", 0).otherwise(1)
    number = F.concat(F.substring(known, F.lit(1), head), F.substring(digits, F.lit(1), F.length(known) - head))
    letters = F.translate(digest, "0123456789", "ghijklmnop")
    local = F.length(F.substring_index(known, "@", 1))
    # At least six letters, so that short addresses stay distinct too.
    email = F.concat(F.substring(letters, F.lit(1), F.greatest(local, F.lit(6))), F.lit("@"), _chosen(["example.com", "example.net", "example.org"], digest, 100))
    octet = lambda at: F.conv(F.substring(digest, at, 2), 16, 10)
    address = F.concat_ws(".", F.lit("10"), octet(1), octet(3), octet(5))  # a private network
    address6 = F.concat_ws(":", F.concat(F.lit("fd"), F.substring(digest, 1, 2)), *[F.substring(digest, at, 4) for at in range(3, 31, 4)])
    first, last = keyed(F.substring_index(known, " ", 1)), keyed(F.substring_index(known, " ", -1))
    cyrillic = known.rlike(r"\p{IsCyrillic}")

    def named(script: str) -> Column:
        female, male = (_chosen(FIRST_NAMES[f"{script} {g}"], first, 1) for g in ("female", "male"))
        either = _chosen([n for g in ("female", "male") for n in FIRST_NAMES[f"{script} {g}"]], first, 1)
        surname = F.initcap(F.concat(*[_chosen(SYLLABLES[script], last, at) for at in (1, 4, 7, 10)]))
        return F.when(known.contains(" "), F.concat_ws(" ", F.when(gender == "f", female).when(gender == "m", male).otherwise(either), surname)).otherwise(surname)

    return (
        F.when(kind == "email", email)
        .when(kind == "secret", F.substring(digest, F.lit(1), F.length(known)))
        .when(kind == "address", address)
        .when(kind == "address6", address6)
        .when(kind == "name", F.when(cyrillic, named("cyrillic")).otherwise(named("latin")))
        .otherwise(number)
    )


def in_the_form_of(entity: Column, kind: Column, new: Column) -> Column:
    """Spell a surrogate as the mention it replaces: separators, title and capitals."""
    digits_upto = lambda i: F.length(F.regexp_replace(F.substring(entity, F.lit(1), i + 1), "[^0-9]", ""))
    number = F.array_join(F.transform(F.split(entity, ""), lambda c, i: F.when(c.between("0", "9"), F.substring(new, digits_upto(i), F.lit(1))).otherwise(c)), "")
    title = F.substring(entity, F.lit(1), F.length(entity) - F.length(_name(entity)))
    return (
        F.when(kind.isin(*NUMBERS), number)
        .when(kind == "name", F.concat(title, F.when(_name(entity) == F.upper(_name(entity)), F.upper(new)).otherwise(new)))
        .when((entity == F.upper(entity)) & (entity != F.lower(entity)), F.upper(new))
        .otherwise(new)
    )


def distinct_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """(kind, known, new) for entities (kind, known, gender): no two identities of a kind share a
    surrogate, and none gets what is another's real value. Colliding ones draw again, all but the
    smallest."""
    known = workspace.stored(entities.groupBy("kind", "known").agg(F.max("gender").alias("gender")), "surrogates")
    new = surrogate(key, F.col("kind"), F.col("known"), F.col("gender"), F.col("draw"))
    current = workspace.stored(known.withColumn("draw", F.lit(0)).withColumn("new", new), "surrogates")
    real = known.select(F.col("kind").alias("k"), F.col("known").alias("real"))
    for _ in range(MOST_DRAWS):
        shared = current.groupBy("kind", "new").agg(F.count("*").alias("n"), F.min("known").alias("keeps")).filter("n > 1")
        clashing = current.join(shared, ["kind", "new"]).filter("known != keeps").select("kind", "known")
        taken = current.join(real, (F.col("kind") == F.col("k")) & (F.lower("new") == F.col("real"))).select("kind", "known")
        again = workspace.stored(clashing.unionByName(taken).distinct().withColumn("again", F.lit(1)), "surrogates")
        if again.isEmpty():
            return current.select("kind", "known", "new")
        redrawn = current.join(again, ["kind", "known"], "left").withColumn("draw", F.col("draw") + F.coalesce("again", F.lit(0)))
        current = workspace.stored(redrawn.withColumn("new", F.when(F.col("again") == 1, new).otherwise(F.col("new"))).drop("again"), "surrogates")
    raise RuntimeError(f"entities still share surrogates after {MOST_DRAWS} draws")


def _renamed(text: Column, names: Column) -> Column:
    """The text with further mentions of names (real, new), whole or by the last name."""

    def replace(text: Column, name: Column) -> Column:
        whole = lambda real: F.concat(F.lit(r"(?<!\p{L})\Q"), real, F.lit(r"\E(?!\p{L})"))
        text = F.regexp_replace(text, whole(name["real"]), name["new"])
        return F.regexp_replace(text, whole(F.substring_index(name["real"], " ", -1)), F.substring_index(name["new"], " ", -1))

    return F.aggregate(names, text, replace)


def replace_entities(docs: DataFrame, key: str) -> DataFrame:
    """Replace the personal data in rows (row, id, text): (row, text, replaced).

    ``replaced`` counts the mentions found by pattern. Texts without personal data, null ones included, stay as
    they are. Repeated rows change alike. Texts are searched once, and what is found is stored without them.
    """
    hinted = F.coalesce(F.col("text").rlike(_HINT), F.lit(False))
    clean = docs.filter(~hinted).select("row", "text", F.lit(0).alias("replaced"))
    docs = docs.filter(hinted).withColumn("same", F.xxhash64("text"))
    found = workspace.stored(docs.select("id", "same", F.regexp_extract_all("text", F.lit(_ANY), F.lit(0)).alias("entities")), "surrogates")
    mentions = found.select("id", "same", F.posexplode("entities").alias("at", "entity")).withColumn("kind", F.coalesce(kind_of(F.col("entity")), F.lit("card")))
    gender = F.when(F.col("entity").rlike(rf"^(?:{FEMALE_TITLES})\.? "), "f").when(F.col("entity").rlike(rf"^(?:{MALE_TITLES})\.? "), "m")
    mentions = workspace.stored(mentions.withColumn("known", identity(F.col("kind"), F.col("entity"))).withColumn("gender", gender), "surrogates")
    spelled = in_the_form_of(F.col("entity"), F.col("kind"), F.col("new"))
    new = mentions.join(distinct_surrogates(mentions, key), ["kind", "known"]).select(
        "id", "same", F.struct("at", spelled.alias("new")).alias("mention"), F.when(F.col("kind") == "name", F.struct(_name(F.col("entity")).alias("real"), _name(spelled).alias("new"))).alias("name")
    )
    # Longer names first, so that a name within another one doesn't cut it.
    longest_first = lambda a, b: F.length(b["real"]) - F.length(a["real"])
    new = new.groupBy("id", "same").agg(F.array_sort(F.collect_set("mention")).alias("new"), F.array_sort(F.array_sort(F.collect_set("name")), longest_first).alias("names"))
    gaps = F.transform(F.split("text", _ANY, -1), lambda gap: F.when(F.size("names") > 0, _renamed(gap, F.col("names"))).otherwise(gap))
    whole = F.array_join(F.zip_with(gaps, F.col("new.new"), lambda gap, n: F.concat(gap, F.coalesce(n, F.lit("")))), "")
    has_any = F.col("new").isNotNull()
    # Stored, the surrogates have a known size: if they are few, Spark takes them to the texts.
    changed = docs.join(workspace.stored(new, "surrogates"), ["id", "same"], "left")
    return clean.unionByName(changed.select("row", F.when(has_any, whole).otherwise(F.col("text")).alias("text"), F.when(has_any, F.size("new")).otherwise(0).alias("replaced")))


def document_surrogates(docs: DataFrame, key: str) -> DataFrame:
    """(doc_id, text, replaced) of each document, with personal data replaced."""
    rows = docs.select(F.struct("doc_id").alias("row"), common.known_as().alias("id"), "text")
    return replace_entities(rows, key).select("row.doc_id", "text", "replaced")


def document_surrogates_job(spark: SparkSession, data_dir: str, key: str | None = None) -> DataFrame:
    """Replace the documents' personal data. Keep the key secret and pass it in; without one, a
    fresh key is drawn, so surrogates differ from run to run."""
    return document_surrogates(common.documents(spark, data_dir), key or token_hex(32))
