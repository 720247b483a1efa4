"""Synthetic sentences with labelled PII, for training when no annotated text is available.

Names and filler words are either common words or random letters, so a model learns formats, context
cues and frequent names. Hard negatives, such as dates, prices, versions, product names, licence
lines and identifiers, are mixed in unlabelled.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator

from vitrina.llm.pii import lexicon
from vitrina.llm.pii.patterns import Span, luhn_sum

# In a template, # is a digit, % a non-zero digit, (a|b) a choice, and {name} a key of
# ``_PLACEHOLDER_GENERATORS``. The entity is delimited by « and ».
_PII_TEMPLATES = {
    "email": [
        "(|email |mail: |contact |write to )«{box}@(|{word}.|{word}#.){word}.{tld}»",
        "«{word}(||##) (at|at|AT) {word} (dot|dot|DOT) {tld}»",
        "«{word} dot {word} at {word} dot {tld}»",
        "(|email: )«{box}( |)[at]( |){word}( |)[dot]( |){tld}»",
        "(|email: )«{box} @ {word}.{tld}»",
    ],
    "ip": [
        "(|IP |host |address |from )«{octet}.{octet}.{octet}.{octet}»",
        "(|IP |host )«(2001|fe80|2a02):{hex4}:{hex4}:{hex4}:{hex4}:{hex4}:{hex4}:{hex4}»",
        "(|IP |host )«(2001|fe80|2a02):{hex4}::{hex4}(|:{hex4})»",
    ],
    "card": ["(|||card |card number: |Visa |tarjeta |carte |Karte )«{card}»"],
    "phone": [
        "(||{call} )«(+1 |){open}###{close} ###-####»",
        "(|{call} |{call} )«0(%# #### ####|%## ### ####|%### ######|%# ########|%##/#######)»",
        "(||{call} )«(%##-###-####|%##.###.####|+1-%##-###-####)»",
        "(||{call} )«+%# (%## ### ###|%# #### ####|% ## ## ## ##|%## #######)»",
        "(|{call} )«0% ## ## ## ##»",
        "{call} «(0%## #######|%## ### ####|%#########|%## ### ###|%##-####)»",
    ],
    "person": [
        "(Mr|Mrs|Ms|Dr|Prof)(.|) «(|{given} ){surname}»",
        "(Herr|Frau|Madame|Monsieur|Señor|Señora|señor|señora|Professor) «(|{given} ){surname}»",
        "(My name is|her name is|Name:|je m'appelle|me llamo|ich heiße) «{given}(| {surname})»",
        "(|||contact |by |with |ask |Dear |From: |and |von |avec |con )«{Given} {surname}»",
        "(|contact |Author: |by |met )«{Given} ({LETTER}. |{Given} |||){surname}»"
        "(| said| wrote|'s)",
        "(Dear|Hi|Hello|Regards,|Thanks,|Sincerely,) «{Given}»",
        "(contact|Contact|signed|Signed by|written by|Dear|Patient:) «{Word} {Surname}»",
    ],
    "address": [
        "(|at |at |to |lives at |Address: )«{house} {place}(|| {place}) {street}»",
        "(at|to|Address:) «{house} {place}(|| {place}) (Drive|Way|Court|Place|Square|Close)»",
        "(|au )«(%|%#|%##)(|,) (rue|avenue|boulevard) (||de la |du |des ){place}(| {Word})»",
        "(|en )«(Calle|Avenida|Plaza|calle) (||de |del ){place}(|,) (%|%#|%##)»",
        "(|in der )«{Word} (Straße|Weg|Platz|Allee) (%|%#|%##)»",
    ],
    "identity": [
        "(||SSN |SSN: |social security number )«###-##-####»",
        "(passport|Passport no.|DNI|DNI:) «(########{LETTER}|{LETTER}########)»",
    ],
    "account": [
        "(|IBAN |IBAN: )«(DE|FR|ES|GB)## #### #### #### #### (##|####)»",
        "(IBAN|IBAN:) «(DE|FR|ES|GB)####################»",
    ],
    "secret": [
        '(token|TOKEN|Token|secret|api_key|password)( = |=|: )"«{key}»"',
        "(password|PASSWORD|Password|token|secret|Passwort|contraseña|mot de passe)"
        "(=|: | = )«{key}»",
        "(password is|Bearer|API key is|API key:|secret key is|access token) «{key}»",
        "(my |the |My |)(password|passphrase|Passwort|pwd)( is| was|:| ist) «{weak_key}»",
        "«(ghp_|sk_live_|xoxb_){key}»",
        "«{access_key}»",
    ],
}
_NON_PII_TEMPLATES = [
    "(|in |since )(19|20)##",
    "(19|20)##-(0%|1#)-(0%|2#)",
    "(0%|1#)(/0%/|.0%.)(19|20)##",
    "(|at )(1#|0%):##(|:##)",
    "(|version |Version |v|release |{Word} |{Word}, Version |{WORD}-{WORD} )%(.#|.#|.#.#|.##.#|)",
    "(|$|€)(%|%#|%##|%,###|%,###,###)(|.##)",
    "(%|%#|%##|%###) ({word}|{Word}|{Word} {Word}|km|kg)",
    "(page|chapter|room|No.|{Word}) (%|%#|%##)(|-%##)",
    "(|order |invoice |ref |ISBN )(%####|%#######|%############|978-#-###-#####-#)",
    "(||order ){not_card}",
    "(|build )%##.(3|4|9)##.%###.%#",
    "%# %# %## %# % %##",
    "{word}(#|##)",
    "(commit|sha|checksum) {key}",
    "(name|Name|token|secret|password|dot|passe|dr|ms|prof|frau|herr) {word}",
    "(name|token|secret|password|dot|passe|dr|ms|herr|llamo)(.|,) ({Word}|{word})",
    "(Name|Token|Secret|Dot|Passe|Dr|Ms|Herr|Frau) {word}",
    "(Copyright|Copyright {open}C{close}|©|in|the) (19|20)## {Word} {Word}(| {Word})",
    '(|{word} |{word}=)"({word}#|{LETTER}#|0x##|%{word}|%e##|{word}_##|%_###_###)"',
    "{word}{open}(%#########|%####|{word}#){close}",
    "(|= |is |of |{word} )%#########",
    "(|the |in |at |by |from |with |contact ){Name} {Name}(|| {Name}| {Name} {Name})",
    "(the |in |on |)({Word} {Name}|{Name} {Word}|{Name} of {Word}|{Word} {Word}|{Word})",
    "(MS|DR|MR|{WORD}) ({Name}|{Word})",
    "(%|%#|%##) {Name} (Drive|Way|Place|{Name}) {plain}",
    "(the|on|a) {Word} (Street|Road|Avenue) ({plain}|{Name})",
    "(build|version|{Name}|kernel) (%|%#).(#|##).(%####|%###).(%|%#|%##)",
    "(under|under the) ({WORD}|{Name}) ({WORD}-{WORD} %.#|{Name} {Name} License, version %)",
    "{WORD}(|!!|:) {WORD}(|!!) {WORD}(|!!)(| %###############!!)",
    "{word}(***|$$$|&&&|;|:| -| {bar}) ({word}|{Word})(***|$$$|&&&|;|?| {bar})",
    "(password|secret|token|key|name) (is|was) ({plain}|{small} {plain}|{word})",
    "({word}|token|name)( = |=|: )({word}_{word}|{word}.{word}|%#|None|{word}#)",
    "(http|https)://(www.|){word}.{tld}(|/{word}|/{word}/%###)",
    "(|-)(%|%#|%##).(####|######)(|, %#.####)",
    "(call|ring|phone|number|on|at) (%|%#|%##|%###|{word}{open}{close})",
    "{stutter}",
    "(The|A|In|Der|Für|Le|El|{Word}) ({Word}|{Name})(| {Word})",
    "(|[|{open})(#|%#), (#|%#)(|, #|, %#, #)",
    "(0x{hex4}{hex4}|0b########|{WORD}#|%#_##_##)",
    "(|{word} |%# ){stutter}(| {stutter})",
    "{marks}(|%|{word}|{Word}|{WORD}#| ){marks}",
    "({word}|%|%#)( |){mark}( |)({word}|%|%#|{open})( |)(|{mark}%#|{mark} %#)",
    'name ("{Word}"|of the {Word} {Word}|of {Word}|{word} {Word})',
]
_PHONE_CONTEXT_TEMPLATES = [
    "(call|Call|ring|reach|text|phone)(| me| us| her| him) (on|at)",
    "(call|phone|Phone|Tel|Tel.|fax|mobile|cell|Telefon|teléfono|téléphone)(|:)",
    "(phone|my|mobile) number is",
]
_PLAIN_EXAMPLE_INTERVAL = 6
_CHOICE = re.compile(r"\(([^()]*)\)")
_PLACEHOLDER = re.compile(r"[#%]|\{(\w+)\}")


def generate_synthetic_examples(
    count: int, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield ``count`` synthetic sentences, each with its PII spans."""
    draw = random.Random(seed)
    templates = [
        (kind, template)
        for kind, templates in _PII_TEMPLATES.items()
        for template in templates
    ]
    templates += [("card", _PII_TEMPLATES["card"][0])] * 3 + [
        ("", template) for template in _NON_PII_TEMPLATES
    ]
    for index in range(count):
        if index % _PLAIN_EXAMPLE_INTERVAL == 0:
            yield "".join(
                _random_prose(draw, starts_sentence=i == 0) for i in range(7)
            ), []
            continue
        text = _random_prose(draw, starts_sentence=draw.random() < 0.7)
        spans = []
        for kind, template in draw.choices(templates, k=draw.choice((1, 2, 2))):
            prefix, *entity_and_suffix = re.split(
                "[«»]", _fill_template(template, draw)
            )
            text += prefix
            if entity_and_suffix:
                spans.append(
                    Span(kind, len(text), len(text) + len(entity_and_suffix[0]))
                )
            text += (
                "".join(entity_and_suffix)
                + draw.choice(["", "", "", ".", ".", ",", "!!", "***"])
                + " "
            )
            text += _random_prose(
                draw, starts_sentence=text.endswith(". ") or draw.random() < 0.1
            )
        yield text, spans


def _random_prose(draw: random.Random, starts_sentence: bool) -> str:
    text = ""
    word_template = draw.choice(
        ["({word}|{word}|{word}|{small}|de)", "({word}|{small}|{plain})"]
    )
    for _ in range(draw.choice([0, 1, 2, 3, 4, 9])):
        word = _fill_template(word_template, draw)
        text += word.title() if starts_sentence else word
        starts_sentence = draw.random() < 0.15
        text += ". " if starts_sentence else draw.choice([" "] * 9 + [", "])
    return text


def _fill_template(template: str, draw: random.Random) -> str:
    def fill_placeholder(match: re.Match) -> str:
        if match[1]:
            return _PLACEHOLDER_GENERATORS[match[1]](draw)
        return str(draw.randint(match[0] == "%", 9))

    return _PLACEHOLDER.sub(
        fill_placeholder,
        _CHOICE.sub(lambda match: draw.choice(match[1].split("|")), template),
    )


def _random_string(draw: random.Random, alphabet: str, length: int) -> str:
    return "".join(draw.choices(alphabet, k=length))


def _random_word(draw: random.Random) -> str:
    return _random_string(draw, string.ascii_lowercase, draw.randint(3, 9))


def _random_repeated_text(draw: random.Random) -> str:
    token = _fill_template(
        "({small} |{small} |at |de |du |dot |{LETTER} |{Word} |%# |{mark}|{mark})", draw
    )
    return (token * draw.randint(2, 20)).strip()


def _random_card_number(draw: random.Random, error: int) -> str:
    group_sizes = draw.choice([(4, 4, 4, 4)] * 4 + [(4, 6, 5), (4, 6, 4)])
    digits = _random_string(draw, string.digits, sum(group_sizes) - 1)
    digits = iter(digits + str((error - luhn_sum(digits + "0")) % 10))
    separator = draw.choice(["", "", " ", "-", "."])
    return separator.join(
        "".join(next(digits) for _ in range(size)) for size in group_sizes
    )


def _random_key(draw: random.Random) -> str:
    alphabet = draw.choice(
        [
            string.hexdigits[:16],
            string.hexdigits.upper(),
            string.ascii_letters + string.digits,
        ]
    )
    return _random_string(draw, alphabet, draw.randint(7, 48)) + draw.choice(
        string.digits
    )


_PLACEHOLDER_GENERATORS = {
    "word": _random_word,
    "Word": lambda draw: _random_word(draw).title(),
    "small": lambda draw: draw.choice(lexicon.STOP_WORDS),
    "plain": lambda draw: draw.choice(lexicon.COMMON_WORDS),
    "Name": lambda draw: draw.choice(lexicon.OTHER_NAMES),
    "Given": lambda draw: draw.choice(lexicon.GIVEN_NAMES),
    "Surname": lambda draw: draw.choice(lexicon.SURNAMES),
    "given": lambda draw: _fill_template("({Given}|{Word})", draw),
    "surname": lambda draw: _fill_template("({Surname}|{Word}|{Word})", draw),
    "place": lambda draw: _fill_template(
        "({Surname}|{Word}|{Word}|{Word}|{Name})", draw
    ),
    "house": lambda draw: _fill_template(
        "(%|%#|%##|%###|%#{LETTER}|%##{LETTER})", draw
    ),
    "street": lambda draw: _fill_template(
        "(Street|Street|Avenue|Road|Lane|Boulevard|St|Ave|Rd)", draw
    ),
    "call": lambda draw: _fill_template(draw.choice(_PHONE_CONTEXT_TEMPLATES), draw),
    "weak_key": lambda draw: _fill_template(
        "({word}|{Word})(%|%#|%##|%###|%{word}|%{word}#)", draw
    ),
    "mark": lambda draw: draw.choice(string.punctuation + "--..::++"),
    "marks": lambda draw: _fill_template("{mark}(|{mark}|{mark}{mark}| {mark})", draw),
    "stutter": _random_repeated_text,
    "bar": lambda draw: "|",
    "WORD": lambda draw: _random_word(draw).upper(),
    "LETTER": lambda draw: draw.choice(string.ascii_uppercase),
    "box": lambda draw: _fill_template("{word}(||.{word}|.##|##|_{word})", draw),
    "tld": lambda draw: draw.choice(["com", "org", "net", "edu", "de", "fr", "es"]),
    "octet": lambda draw: str(draw.randrange(draw.choice([10, 256, 256]))),
    "hex4": lambda draw: _random_string(
        draw, string.hexdigits[:16], draw.choice([3, 4, 4])
    ),
    "card": lambda draw: _random_card_number(draw, error=0),
    "not_card": lambda draw: _random_card_number(draw, error=draw.randint(1, 9)),
    "key": _random_key,
    "access_key": lambda draw: "AKIA"
    + _random_string(draw, string.ascii_uppercase + "234567", 16),
    "open": lambda draw: "(",
    "close": lambda draw: ")",
}
