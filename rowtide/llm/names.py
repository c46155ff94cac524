"""Common given names, used to detect person names and to generate surrogates.

Names that are also common words, such as Mark or Rose, are deliberately excluded.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

GivenNames = Mapping[tuple[str, str], Sequence[str]]
"""Maps (script, gender) to two or more names. Names must be unique across entries."""

GIVEN_NAMES: GivenNames = {
    ("Latin", "female"): (
        "Aisha Alice Amelia Anna Barbara Camille Carmen Charlotte Chloé Claudia Elena Elizabeth "
        "Emily Emma Fatima Hannah Isabel Jane Janet Jennifer Jessica Julia Katharina Laura Linda "
        "Lisa Lucía Maria María Marie Mary Monika Natalia Olivia Patricia Priya Sarah Sophie Susan"
    ).split(),
    ("Latin", "male"): (
        "Ahmed Andreas Andrew Antonio Bob Carlos Charles Daniel David Diego François George Henry "
        "Jacques James Javier John José Joseph Juan Jürgen Klaus Lukas Matthew Michael Miguel "
        "Mohammed Pablo Paul Peter Pierre Rahul Richard Robert Stefan Thomas Tom William Wolfgang"
    ).split(),
    (
        "Cyrillic",
        "female",
    ): "Анна Дарья Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    (
        "Cyrillic",
        "male",
    ): "Алексей Андрей Борис Дмитрий Иван Михаил Николай Павел Сергей".split(),
    ("Greek", "female"): "Αικατερίνη Βασιλική Δήμητρα Ελένη Μαρία Σοφία".split(),
    (
        "Greek",
        "male",
    ): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης".split(),
}

# Honorifics in English, German, French and Spanish.
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Mlle Señor Señora Sr Sra".split()


def flatten_given_names(given_names: GivenNames) -> list[str]:
    return [name for names in given_names.values() for name in names]
