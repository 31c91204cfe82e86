"""Word lists for PII detection in English, German, French and Spanish."""

GIVEN_NAMES = """
    alice anna barbara carlos carmen claire daniel david elena elizabeth emily emma hans james jane
    javier jean jennifer john jose juan julia klaus laura linda lucas luis maria marie mary michael
    olivia patricia paul peter pierre richard robert sarah sofia sophie susan thomas william
""".split()
FAMILY_NAMES = """
    anderson becker bernard brown davis doe dubois dupont fernandez fischer garcia gonzalez johnson
    jones lopez martin martinez meyer miller moreau müller rodriguez sanchez schmidt schneider smith
    taylor wagner weber williams wilson
""".split()
HONORIFICS = (
    "mr mrs ms miss dr prof herr frau mme mlle monsieur madame señor señora".split()
)
REPORTING_VERBS = "said says wrote told asked replied sagte schrieb dijo".split()
STREET_WORDS = "street road avenue lane drive boulevard court square".split()
LEADING_STREET_WORDS = "rue calle avenida".split()
MONTHS = """
    january february march april may june july august september october november december
""".split()

# Cue words that typically precede each kind of PII.
CUES = {
    "email": "email mail contact".split(),
    "ip": "ip host client".split(),
    "card": "card visa mastercard kreditkarte carte tarjeta".split(),
    "phone": "phone call tel mobile fax telefon téléphone teléfono".split(),
    "name": "name named dear signed patient nom nombre".split(),
    "address": "address lives adresse dirección".split(),
    "birthdate": "born birth dob birthday geboren née nacido".split(),
    "identity": "ssn passport reisepass passeport pasaporte".split(),
    "iban": "iban account konto compte cuenta".split(),
    "secret": "token password secret key bearer passwort contraseña".split(),
}
# Cue words that typically precede non-PII numbers and codes.
IMPERSONAL_CUES = (
    "order invoice version isbn commit checksum item ticket page total build".split()
)

WORD_CLASSES = {
    word: name
    for name, members in {
        "given": GIVEN_NAMES,
        "family": FAMILY_NAMES,
        "honorific": HONORIFICS,
        "reporting": REPORTING_VERBS,
        "street": STREET_WORDS + LEADING_STREET_WORDS,
        "month": MONTHS,
        **{f"cue:{kind}": cues for kind, cues in CUES.items()},
        "cue:none": IMPERSONAL_CUES,
    }.items()
    for word in members
}
