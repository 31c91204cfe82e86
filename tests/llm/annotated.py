"""Hand-annotated evaluation sentences, held out from all tagger training and tuning.

All names, numbers, addresses and credentials are synthetic test data.
"""

import re
from collections.abc import Iterator

SENTENCES = """
Please forward the minutes to «email k.osei@example.org» before Friday.
Bounces go to «email postmaster [at] example [dot] net», not to me.
Our front desk answers on «phone +44 20 7946 0958» until six.
If nobody picks up, try my mobile: «phone 07700 900123».
She left her number, «phone (202) 555-0147», on a napkin.
The attack came from «ip 203.0.113.77» shortly after midnight.
Traffic to «ip 2001:db8::8a2e:370:7334» was dropped.
He paid with «card 4012 8888 8888 1881» and kept the receipt.
Dear «name Ingrid Halvorsen», thank you for your patience.
Mrs «name Adeyemi» will chair the next session.
The X-ray was reviewed by Dr. «name Tomás Ó Briain» on Monday.
«name Kwame Mensah» said the bridge would reopen in spring.
Yesterday «name Sarah Okonkwo» moved to the third floor.
We met «name Rukmini Venkatesan» at the station.
Signed: «name Γιώργος Παπαδάκης»
Herr «name Brückner» hat den Vertrag gekündigt.
Nombre: «name Ximena Quispe»
Parcels go to «address 48 Larkspur Lane» from now on.
Il habite au «address 12 rue des Tilleuls» depuis mai.
Die Praxis ist in der «address Lindenstraße 5».
The applicant was born «birthdate 14/02/1979» in Leeds.
DOB: «birthdate 2003-11-30»
Her SSN is «identity 219-09-9999», according to the form.
Passport «identity C01X00T47» expires next year.
Wire the deposit to «iban GB29 NWBK 6016 1331 9268 19» by noon.
export API_TOKEN=«secret 9f8e7d6c5b4a39281706f5e4d3c2b1a0»
The wifi password is «secret tr0ub4dor», all lower case.
password: "«secret s3cr3t-Sauce!»"
The Golden Gate Bridge opened on 27 May 1937.
Order 5550123456 shipped with version 10.2.3 of the firmware.
The key to good bread is time, and the name of the game is patience.
Sales rose 12.5% to 4,300,000 units between 2019 and 2023.
See commit 3f2a9c1d8e7b6a5f4c3d2e1f0a9b8c7d6e5f4a3b for details.
The United Nations met in room 204 at 10:30.
Call it a day once page 117 is done.
The address 999.12.300.4 is not a valid one.
"""


def annotated_sentences() -> Iterator[tuple[str, set[tuple[str, int, int]]]]:
    for line in SENTENCES.strip().splitlines():
        text, *parts = re.split(r"«(\w+) (.*?)»", line)
        spans = set()
        for kind, value, trailing_text in zip(parts[::3], parts[1::3], parts[2::3]):
            spans.add((kind, len(text), len(text) + len(value)))
            text += value + trailing_text
        yield text, spans
