"""Texts in another language than stated, found among texts that mostly state theirs rightly."""

from lumen.operators import languages as la

# sentences made up for the test
SENTENCES = {
    "en": ["the old house stands near the river and nobody lives there", "we walked through the town with our friends in the evening",
           "she said that the weather would be better on the other side", "there is nothing like a warm bread from this small shop"],
    "fr": ["la vieille maison est près de la rivière et personne n'y habite", "nous avons marché dans la ville avec nos amis le soir",
           "elle disait que le temps serait meilleur de l'autre côté", "il n'y a rien de mieux que le pain chaud de cette petite boutique"],
    "de": ["das alte Haus steht am Fluss und niemand wohnt mehr dort", "wir sind am Abend mit unseren Freunden durch die Stadt gegangen",
           "sie sagte, dass das Wetter auf der anderen Seite schöner wäre", "es gibt nichts Besseres als ein warmes Brot aus diesem kleinen Laden"],
    "es": ["la casa vieja está cerca del río y nadie vive allí", "caminamos por la ciudad con nuestros amigos por la noche",
           "ella decía que el tiempo sería mejor del otro lado", "no hay nada como el pan caliente de esta pequeña tienda"],
}


def _text(language: str, i: int) -> str:
    own = SENTENCES[language]
    return ". ".join(own[(i + j) % 4] for j in range(2 + i % 2))


def test_wrong_statements_are_found_whatever_the_case_and_accents(spark):
    rows = [("a", 100 * n + i, _text(lang, i), f" {lang.upper()} ") for n, lang in enumerate(SENTENCES) for i in range(30)]
    rows += [("b", i, _text("de", i), "en") for i in range(12)]  # one site presets its form
    rows += [("a", 901, _text("fr", 1).upper(), "es"), ("a", 902, _unaccented(_text("es", 2)), "fr"), ("a", 903, _text("en", 0), "de"), ("a", 904, _text("en", 0), "de")]
    rows += [("a", 905, None, "en"), ("a", 906, "", "en"), ("a", 907, "4711 a@b.example", "fr"), ("a", 908, _text("fr", 0), None), ("a", 909, _text("fr", 0), "xx")]
    got = {(r["origin"], r["id"]): (r["stated"], r["found"]) for r in la.language_mismatches(spark.createDataFrame(rows, "origin string, id long, text string, lang string")).collect()}
    assert got == {("b", i): ("en", "de") for i in range(12)} | {
        ("a", 901): ("es", "fr"), ("a", 902): ("fr", "es"), ("a", 903): ("de", "en"), ("a", 904): ("de", "en")}


def _unaccented(text: str) -> str:
    return text.translate(str.maketrans(la.ACCENTED, la.PLAIN))


def test_no_rows_give_no_rows(spark):
    assert la.language_mismatches(spark.createDataFrame([], "origin string, id long, text string, lang string")).count() == 0
