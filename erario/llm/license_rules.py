"""Signatures of licenses, as regular expressions over lower-case words joined by single spaces.

``NAMES`` has a line for each license: its label, a keyword that every match
holds, its full name and its short name (``=`` where it is the label's words).
``TEXTS`` has passages that identify a license without naming it.
"""

NAMES = r"""
mit            | mit        | mit licen[cs]e|expat licen[cs]e mit                                     | mit
mit-0          | attribution| mit no attribution(?: licen[cs]e)?                                      | mit 0
x11            | x11        | x11 licen[cs]e                                                          | =
apache-1       | apache     | apache(?: software)? licen[cs]e (?:version |v)?1(?: [01])?              | apache 1(?: [01])?
apache-2       | apache     | apache(?: software)? licen[cs]e (?:version |v ?)?2(?: 0)?               | apache(?: licen[cs]e)?(?: v?2(?: 0)?)?
bsd-0          | bsd        | (?:zero clause|0 clause) bsd(?: licen[cs]e)?                            | 0bsd
bsd-2          | bsd        | (?:simplified|freebsd|2 clause|two clause) bsd(?: licen[cs]e)?|bsd 2 clause(?: licen[cs]e)? | bsd 2(?: clause)?
bsd-3          | bsd        | (?:new|revised|modified|3 clause|three clause) bsd licen[cs]e|bsd 3 clause(?: licen[cs]e)?   | bsd 3(?: clause)?
bsd-4          | bsd        | (?:original|4 clause|four clause) bsd licen[cs]e|bsd 4 clause(?: licen[cs]e)?               | bsd 4(?: clause)?
bsd            | bsd        | bsd(?: style)? licen[cs]e                                               | bsd
isc            | isc        | isc licen[cs]e                                                          | isc
gpl-1          | general public | (?:gnu )?general public licen[cs]e (?:version |v ?)?1(?: 0)?        | gpl v?1(?: 0)?
gpl-2          | general public | (?:gnu )?general public licen[cs]e (?:version |v ?)?2(?: 0)?        | gpl v?2(?: 0)?
gpl-3          | general public | (?:gnu )?general public licen[cs]e (?:version |v ?)?3(?: 0)?        | gpl v?3(?: 0)?
gpl            | general public | (?:gnu )?general public licen[cs]e                                  | gpl
lgpl-2         | general public | (?:gnu )?(?:lesser|library) general public licen[cs]e (?:version |v ?)?2(?: [01])? | lgpl v?2(?: [01])?
lgpl-3         | general public | (?:gnu )?lesser general public licen[cs]e (?:version |v ?)?3(?: 0)?         | lgpl v?3(?: 0)?
lgpl           | general public | (?:gnu )?(?:lesser|library) general public licen[cs]e                      | lgpl
agpl-3         | general public | (?:gnu )?affero general public licen[cs]e (?:version |v ?)?3(?: 0)?         | agpl v?3(?: 0)?
agpl           | general public | (?:gnu )?affero general public licen[cs]e                                   | agpl
gfdl           | documentation | (?:gnu )?free documentation licen[cs]e(?: (?:version |v)?1(?: [123])?)?      | gfdl(?: 1(?: [123])?)?
mpl-1          | mozilla    | mozilla public licen[cs]e (?:version |v ?)?1(?: [01])?                  | mpl 1(?: [01])?
mpl-2          | mozilla    | mozilla public licen[cs]e (?:version |v ?)?2(?: 0)?                     | mpl 2(?: 0)?
mpl            | mozilla    | mozilla public licen[cs]e                                               | mpl
epl-1          | eclipse    | eclipse public licen[cs]e (?:version |v ?)?1(?: 0)?                     | epl 1(?: 0)?
epl-2          | eclipse    | eclipse public licen[cs]e (?:version |v ?)?2(?: 0)?                     | epl 2(?: 0)?
epl            | eclipse    | eclipse public licen[cs]e                                               | epl
cddl-1         | distribution | common development and distribution licen[cs]e(?: (?:version |v)?1(?: [01])?)?  | cddl(?: 1(?: [01])?)?
cpl-1          | common public | common public licen[cs]e(?: (?:version |v)?1(?: 0)?)?                | cpl 1(?: 0)?
eupl-1         | european union | european union public licen[cs]e(?: (?:version |v)?1(?: [012])?)?   | eupl(?: 1(?: [012])?)?
artistic-1     | artistic   | artistic licen[cs]e (?:version |v)?1(?: 0)?                             | artistic 1(?: 0)?
artistic-2     | artistic   | artistic licen[cs]e (?:version |v)?2(?: 0)?                             | artistic 2(?: 0)?
artistic       | artistic   | artistic licen[cs]e                                                     | artistic
bsl-1          | boost      | boost software licen[cs]e(?: (?:version |v)?1(?: 0)?)?                  | bsl 1(?: 0)?
busl-1         | business source | business source licen[cs]e(?: (?:version |v)?1(?: [01])?)?         | busl 1(?: [01])?
sspl-1         | server side | server side public licen[cs]e(?: (?:version |v)?1(?: 0)?)?             | sspl 1(?: 0)?
elastic-2      | elastic    | elastic licen[cs]e(?: (?:version |v)?2(?: 0)?)?                         | elastic 2(?: 0)?
zlib           | zlib       | zlib(?: libpng)? licen[cs]e                                             | zlib
libpng         | libpng     | libpng licen[cs]e(?: (?:version |v)?2)?                                 | libpng(?: 2(?: 0)?)?
unlicense      | unlicense  | the unlicense                                                           | unlicense
wtfpl          | do what the | do what the \S+ you want to public licen[cs]e                          | wtfpl
zpl-2          | zope       | zope public licen[cs]e(?: (?:version |v)?2(?: [01])?)?                  | zpl 2(?: [01])?
psf-2          | python     | python software foundation licen[cs]e(?: (?:version |v)?2(?: 0)?)?      | psf 2(?: 0)?|python 2 0
ruby           | ruby       | ruby licen[cs]e                                                         | ruby
php-3          | php        | php licen[cs]e(?: (?:version |v)?3(?: 0?1?)?)?                          | php 3(?: 01)?
postgresql     | postgresql | postgresql licen[cs]e                                                   | postgresql
openssl        | openssl    | openssl licen[cs]e                                                      | openssl
ncsa           | ncsa       | (?:university of illinois )?ncsa open source licen[cs]e                 | ncsa
curl           | curl       | curl licen[cs]e                                                         | curl
vim            | vim        | vim licen[cs]e                                                          | vim
ftl            | freetype   | freetype (?:project )?licen[cs]e                                        | ftl
ofl-1          | open font  | (?:sil )?open font licen[cs]e(?: (?:version |v)?1(?: [01])?)?           | ofl 1(?: [01])?
ijg            | jpeg group | independent jpeg group licen[cs]e                                       | ijg
icu            | icu        | icu licen[cs]e                                                          | icu
unicode        | unicode    | unicode (?:licen[cs]e|terms of use)(?: v3)?                             | unicode (?:3 0|dfs 201[56]|tou)
w3c            | w3c        | w3c software (?:notice and )?licen[cs]e                                 | w3c
ms-pl          | microsoft  | microsoft public licen[cs]e                                             | ms pl
ms-rl          | microsoft  | microsoft reciprocal licen[cs]e                                         | ms rl
ipl-1          | ibm        | ibm public licen[cs]e(?: (?:version |v)?1(?: 0)?)?                      | ipl 1(?: 0)?
apsl-2         | apple      | apple public source licen[cs]e(?: (?:version |v)?2(?: 0)?)?             | apsl 2(?: 0)?
qpl-1          | public licen | q public licen[cs]e(?: (?:version |v)?1(?: 0)?)?                       | qpl 1(?: 0)?
osl-3          | open software | open software licen[cs]e(?: (?:version |v)?3(?: 0)?)?                | osl 3(?: 0)?
afl-3          | academic free | academic free licen[cs]e(?: (?:version |v)?3(?: 0)?)?                | afl 3(?: 0)?
ecl-2          | educational community | educational community licen[cs]e(?: (?:version |v)?2(?: 0)?)? | ecl 2(?: 0)?
cecill-2       | cecill     | cecill (?:free software )?licen[cs]e(?: (?:version |v)?2(?: [01])?)?    | cecill(?: 2(?: [01])?)?
mulan-2        | mulan      | mulan (?:permissive software|psl) licen[cs]e(?: (?:version |v)?2)?      | mulanpsl 2(?: 0)?
upl-1          | universal permissive | universal permissive licen[cs]e(?: (?:version |v)?1(?: 0)?)?  | upl 1(?: 0)?
blueoak-1      | blue oak   | blue oak model licen[cs]e(?: (?:version |v)?1(?: 0 0)?)?                | blueoak 1 0 0
beerware       | beer       | beer ?ware licen[cs]e                                                   | beerware
lppl-1         | latex      | latex project public licen[cs]e(?: (?:version |v)?1(?: [0-3]\S*)?)?     | lppl 1(?: [0-3]\S*)?
odbl-1         | open database | open database licen[cs]e(?: (?:version |v)?1(?: 0)?)?                | odbl(?: 1(?: 0)?)?
odc-by-1       | open data commons | open data commons attribution licen[cs]e(?: (?:version |v)?1(?: 0)?)? | odc by(?: 1(?: 0)?)?
pddl-1         | public domain dedication | (?:open data commons )?public domain dedication and licen[cs]e | pddl(?: 1(?: 0)?)?
dl-de          | datenlizenz | datenlizenz deutschland (?:namensnennung|zero)(?: (?:version )?2(?: 0)?)? | dl de (?:by|zero)(?: 2 0)?
etalab-2       | licence ouverte | licence ouverte(?: open licence)?(?: (?:version )?2(?: 0)?)?       | etalab 2(?: 0)?
ogl-3          | open government | open government licen[cs]e(?: (?:version |v ?)?3(?: 0)?)?          | ogl(?: uk)? 3(?: 0)?
gpl-cc         | cooperation | gpl cooperation commitment(?: (?:version )?1(?: 0)?)?                  | gpl cc 1 0
openrail       | rail       | (?:creativeml |bigscience )?(?:open ?)?rail m? ?licen[cs]e              | (?:creativeml |bigscience )?openrail(?: m)?
llama          | llama      | llama \S+(?: \S+)? community licen[cs]e(?: agreement)?                  | llama \d(?: \d)?
cc0            | cc0        | cc0(?: 1 0)? universal(?: public domain dedication)?                    | cc0(?: 1(?: 0)?)?
cc-by-nc-nd    | creative   | creative commons attribution non ?commercial no ?deriv\S*(?: [1-4] \d)? | cc by nc nd(?: [1-4](?: \d)?)?
cc-by-nc-sa    | creative   | creative commons attribution non ?commercial share ?alike(?: [1-4] \d)? | cc by nc sa(?: [1-4](?: \d)?)?
cc-by-nc       | creative   | creative commons attribution non ?commercial(?: [1-4] \d)?              | cc by nc(?: [1-4](?: \d)?)?
cc-by-nd       | creative   | creative commons attribution no ?deriv\S*(?: [1-4] \d)?                 | cc by nd(?: [1-4](?: \d)?)?
cc-by-sa       | creative   | creative commons attribution share ?alike(?: [1-4] \d)?                 | cc by sa(?: [1-4](?: \d)?)?
cc-by          | creative   | creative commons attribution(?: [1-4] \d)?                              | cc by(?: [1-4](?: \d)?)?
cc             | creative   | creative commons licen[cs]e                                             | creative commons
public-domain  | public domain | (?:released into|dedicated to|placed in|is in) the public domain     | public domain
"""

TEXTS = r"""
mit          | permission is hereby granted | permission is hereby granted free of charge to any person obtaining a copy of this software
mit          | the above copyright notice   | the above copyright notice and this permission notice shall be included in all copies or substantial portions
apache-2     | except in compliance         | you may not use this file except in compliance with the licen[cs]e
bsd          | redistribution and use       | redistribution and use in source and binary forms with or without modification are permitted
bsd-3        | endorse or promote           | may be used to endorse or promote products derived from this software without specific prior written permission
bsd-4        | advertising materials        | all advertising materials mentioning features or use of this software must display the following acknowledge?ment
isc          | with or without fee          | permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted
gpl          | free software foundation     | under the terms of the gnu general public licen[cs]e as published by the free software foundation
gpl-2        | later version                | either version 2 of the licen[cs]e or (?:at your option )?any later version
gpl-3        | later version                | either version 3 of the licen[cs]e or (?:at your option )?any later version
lgpl         | free software foundation     | under the terms of the gnu (?:lesser|library) general public licen[cs]e as published by the free software foundation
agpl         | free software foundation     | under the terms of the gnu affero general public licen[cs]e as published by the free software foundation
gfdl         | invariant sections           | with no invariant sections no front cover texts and no back cover texts
mpl-2        | source code form             | this source code form is subject to the terms of the mozilla public licen[cs]e
epl          | accompanying materials       | this program and the accompanying materials are made available under the terms of the eclipse public licen[cs]e
bsl-1        | object code generated        | in the form of machine executable object code generated by a source language processor
zlib         | plainly marked               | altered source versions must be plainly marked as such and must not be misrepresented as being the original
unlicense    | unencumbered                 | this is free and unencumbered software released into the public domain
wtfpl        | you just do what             | 0 you just do what the \S+ you want to
cc0          | waived all copyright         | has waived all copyright and related or neighboring rights
cc           | creativecommons              | creativecommons org licenses \S+
cc-by-nc     | creativecommons              | creativecommons org licenses by nc
cc-by-sa     | creativecommons              | creativecommons org licenses by sa
cc0          | creativecommons              | creativecommons org publicdomain zero
ofl-1        | reserved font name           | with reserved font name
beerware     | buy me a beer                | you can buy me a beer in return
proprietary  | all rights reserved          | all rights reserved
proprietary  | confidential                 | (?:proprietary and confidential|confidential and proprietary)
proprietary  | unauthori                    | unauthori[sz]ed (?:copying|reproduction|distribution|use)(?: \S+){0,6} is strictly prohibited
proprietary  | prior written                | may not be (?:reproduced|copied|distributed)(?: \S+){0,8} without(?: the)? prior written (?:permission|consent)
no-ai        | machine learning             | may not be used (?:to train|for training) (?:\S+ ){0,4}machine learning
"""
