"""Signatures of software, content and data licenses.

Patterns are regular expressions over a text's lower-case words, joined by single
spaces, and match whole words only.  A line without indent names the license of
the lines below it.  They give a strength, a word that every match holds, and the
pattern.  Strength 3 is the wording of the license or of its grant, 2 an
identifier or address, 1 a mention of its name.  Earlier lines win ties.
"""

SIGNATURES = r"""
mit
  3 granted permission is hereby granted free of charge to any person obtaining a copy of this software
  3 license (?:licensed|released|distributed|available|published|provided) under (?:the )?(?:terms of the )?mit license
  3 license subject to the (?:terms of the )?mit license
  2 mit spdx license identifier mit
  2 licenses opensource org licenses mit(?: license)?
  1 license (?:the )?mit license
  1 mit mit x11 license
  1 expat expat license
mit-0
  3 granted permission is hereby granted free of charge .{0,400} without restriction including .{0,300} furnished to do so the software is provided
  2 mit spdx license identifier mit 0
  1 attribution mit no attribution(?: license)?
apache-2
  3 apache licensed under the apache license version 2(?: 0)?
  3 apache (?:released|distributed|available|published) under (?:the )?(?:terms of the )?apache (?:software )?license(?: version)?(?: v?2)?(?: 0)?
  3 compliance you may not use this file except in compliance with the license
  2 apache spdx license identifier apache 2 0
  2 apache apache org licenses license 2 0(?: txt| html)?
  1 apache apache (?:software )?license(?: version)? v?2(?: 0)?
  1 apache apache v?2(?: 0)? licensed?
  1 asl asl 2 0
apache-1.1
  3 apache this product includes software developed by the apache (?:software foundation|group)
  2 apache spdx license identifier apache 1 [01]
  1 apache apache (?:software )?license(?: version)? v?1(?: [01])?
bsd-2-clause
  2 bsd spdx license identifier bsd 2 clause
  2 licenses opensource org licenses bsd 2 clause
  1 bsd (?:simplified|freebsd|2 clause|two clause) bsd license
  1 bsd bsd 2 clause(?: simplified)?(?: license)?
bsd-3-clause
  3 redistributions redistributions in binary form must reproduce the above copyright notice .{0,250} neither the names? of
  3 endorse may be used to endorse or promote products derived from this software without specific prior written permission
  2 bsd spdx license identifier bsd 3 clause
  2 licenses opensource org licenses bsd 3 clause
  1 bsd (?:new|modified|revised|3 clause|three clause) bsd license
  1 bsd bsd 3 clause(?: new| revised)?(?: license)?
bsd-4-clause
  3 advertising all advertising materials mentioning features or use of this software must display
  2 bsd spdx license identifier bsd 4 clause
  1 bsd (?:original|old|4 clause|four clause) bsd license
bsd
  3 redistribution redistribution and use in source and binary forms with or without modification are permitted
  3 bsd (?:licensed|released|distributed|available) under (?:the |a )?(?:terms of the )?bsd(?: style)? license
  1 bsd bsd(?: style)? licensed?
0bsd
  2 0bsd spdx license identifier 0bsd
  1 bsd (?:zero clause|0 clause|free public) bsd(?: license)?
isc
  3 fee permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
  2 isc spdx license identifier isc
  2 isc opensource org licenses isc(?: license)?
  1 isc (?:under the )?isc license
gpl-3
  3 gnu gnu general public license .{0,60} either version 3 of the license
  3 gnu licensed under the gnu general public license version 3(?: 0)?
  3 copyleft the gnu general public license is a free copyleft license for software and other kinds of works
  2 gpl spdx license identifier gpl 3 0(?: only| or later)?
  2 gpl gnu org licenses gpl 3 0(?: txt| html| en html)?
  1 gnu gnu general public license(?: gpl)? (?:version |v)3(?: 0)?
  1 gplv3 (?:gnu )?gplv3
  1 gpl (?:gnu )?gpl (?:version |v)?3(?: 0)?
gpl-2
  3 gnu gnu general public license .{0,60} either version 2 of the license
  3 gnu licensed under the gnu general public license version 2(?: 0)?
  3 guarantee by contrast the gnu general public license is intended to guarantee your freedom
  2 gpl spdx license identifier gpl 2 0(?: only| or later)?
  2 gpl gnu org licenses (?:old licenses )?gpl 2 0(?: txt| html| en html)?
  1 gnu gnu general public license(?: gpl)? (?:version |v)2(?: 0)?
  1 gplv2 (?:gnu )?gplv2
  1 gpl (?:gnu )?gpl (?:version |v)?2(?: 0)?
gpl
  3 gnu under the terms of the gnu general public license
  2 gpl gnu org (?:copyleft|licenses) gpl(?: html| txt)?
  1 gnu gnu general public licen[cs]e
  1 gpl gnu gpl
  1 gpl gpl licensed?
lgpl-3
  3 lesser gnu lesser general public license .{0,60} either version 3 of the license
  2 lgpl spdx license identifier lgpl 3 0(?: only| or later)?
  2 lgpl gnu org licenses lgpl 3 0(?: txt| html)?
  1 lesser gnu lesser general public license(?: lgpl)? (?:version |v)3(?: 0)?
  1 lgplv3 (?:gnu )?lgplv3
  1 lgpl (?:gnu )?lgpl (?:version |v)?3(?: 0)?
lgpl-2.1
  3 lesser gnu lesser general public license .{0,60} either version 2 1 of the license
  2 lgpl spdx license identifier lgpl 2 1(?: only| or later)?
  2 lgpl gnu org licenses (?:old licenses )?lgpl 2 1(?: txt| html)?
  1 lesser gnu lesser general public license(?: lgpl)? (?:version |v)2 1
  1 lgpl (?:gnu )?lgpl (?:version |v)?2 1
lgpl
  3 lesser under the terms of the gnu lesser general public license
  3 library under the terms of the gnu library general public license
  1 lesser gnu lesser general public licen[cs]e
  1 library gnu library general public licen[cs]e
  1 lgpl (?:gnu )?lgpl
agpl-3
  3 affero gnu affero general public license .{0,60} either version 3 of the license
  3 affero under the terms of the gnu affero general public license
  2 agpl spdx license identifier agpl 3 0(?: only| or later)?
  2 agpl gnu org licenses agpl(?: 3 0)?(?: txt| html)?
  1 affero (?:gnu )?affero general public licen[cs]e(?: version 3(?: 0)?)?
  1 agplv3 (?:gnu )?agplv3
  1 agpl (?:gnu )?agpl(?: (?:version |v)?3(?: 0)?)?
gfdl
  3 documentation permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license
  2 gfdl spdx license identifier gfdl 1 [123](?: only| or later)?
  2 fdl gnu org (?:copyleft|licenses) fdl(?: 1 [123])?(?: html| txt)?
  1 documentation gnu free documentation licen[cs]e
  1 gfdl gfdl
mpl-2
  3 mozilla this source code form is subject to the terms of the mozilla public license v 2 0
  2 mpl spdx license identifier mpl 2 0
  2 mpl mozilla org (?:en us )?mpl 2 0
  1 mozilla mozilla public license(?: version| v)? 2(?: 0)?
  1 mpl mpl (?:v)?2(?: 0)?
mpl-1.1
  3 mozilla the contents of this file are subject to the mozilla public license version 1 1
  2 mpl spdx license identifier mpl 1 [01]
  1 mozilla mozilla public license(?: version| v)? 1 [01]
epl-2
  3 eclipse this program and the accompanying materials are made available under the terms of the eclipse public license (?:v )?2 0
  2 epl spdx license identifier epl 2 0
  2 epl eclipse org legal epl 2 0
  1 eclipse eclipse public license(?: version| v)? 2(?: 0)?
epl-1
  3 eclipse made available under the terms of the eclipse public license v1 0
  2 epl spdx license identifier epl 1 0
  2 epl eclipse org legal epl v10(?: html)?
  1 eclipse eclipse public license(?: version 1 0| v1 0)?
cddl
  3 development subject to the terms of the common development and distribution license
  2 cddl spdx license identifier cddl 1 [01]
  1 development common development and distribution license
cpl-1
  2 cpl spdx license identifier cpl 1 0
  1 common common public license(?: version)?(?: 1 0)?
eupl
  3 eupl licensed under the eupl(?: version 1 [12])?
  2 eupl spdx license identifier eupl 1 [012]
  1 european european union public licen[cs]e
artistic-2
  2 artistic spdx license identifier artistic 2 0
  1 artistic (?:the )?artistic license 2 0
artistic-1
  3 artistic under the terms of the (?:perl )?artistic license
  2 artistic spdx license identifier artistic 1 0(?: perl)?
  1 artistic (?:the )?(?:perl )?artistic license
perl
  3 perl under the same terms as perl itself
zlib
  3 misrepresented the origin of this software must not be misrepresented you must not claim that you wrote the original software
  2 zlib spdx license identifier zlib
  1 zlib zlib(?: libpng)? license
libpng
  2 libpng spdx license identifier libpng(?: 2 0)?
  1 libpng (?:png|libpng) license
boost-1
  3 boost distributed under the boost software license version 1 0
  2 bsl spdx license identifier bsl 1 0
  2 boost boost org license 1 0 txt
  1 boost boost software license
unlicense
  3 unencumbered this is free and unencumbered software released into the public domain
  2 unlicense spdx license identifier unlicense
  2 unlicense unlicense org
  1 unlicense the unlicense
wtfpl
  2 wtfpl spdx license identifier wtfpl
  1 wtfpl wtfpl
  1 want do what the [^ ]+ you want to public license
public-domain
  3 domain (?:released|dedicated|placed) (?:in)?to the public domain
  3 domain (?:is|are) in the public domain
  3 domain no copyright is claimed .{0,60} public domain
  1 domain public domain dedication
cc0-1
  3 waived to the extent possible under law .{0,80} has waived all copyright
  2 cc0 spdx license identifier cc0 1 0
  2 publicdomain creativecommons org publicdomain zero 1 0
  1 cc0 cc0(?: 1 0)?(?: universal)?
  1 zero creative commons zero(?: v?1 0)?(?: universal)?
cc-pdm
  2 publicdomain creativecommons org publicdomain mark 1 0
  1 mark public domain mark(?: 1 0)?
cc-by
  3 attribution licensed under (?:a |the )?creative commons attribution(?: [1-4] [05])?(?: international| unported| generic)? licen[cs]e
  2 cc spdx license identifier cc by [1-4] [05]
  2 creativecommons creativecommons org licenses by [1-4] [05]
  1 attribution creative commons attribution(?: [1-4] [05])?(?: international| unported| generic)?(?: licen[cs]e)?
  1 cc cc by(?: [1-4] [05])?
cc-by-sa
  3 attribution licensed under (?:a |the )?creative commons attribution share ?alike(?: [1-4] [05])?
  2 cc spdx license identifier cc by sa [1-4] [05]
  2 creativecommons creativecommons org licenses by sa [1-4] [05]
  1 sharealike creative commons attribution sharealike(?: [1-4] [05])?(?: international| unported| generic)?(?: licen[cs]e)?
  1 alike creative commons attribution share alike(?: [1-4] [05])?(?: international| unported| generic)?(?: licen[cs]e)?
  1 cc cc by sa(?: [1-4] [05])?
cc-by-nd
  2 cc spdx license identifier cc by nd [1-4] [05]
  2 creativecommons creativecommons org licenses by nd [1-4] [05]
  1 attribution creative commons attribution no ?deriv(?:s|atives|ative works)(?: [1-4] [05])?(?: international| unported| generic)?(?: licen[cs]e)?
  1 cc cc by nd(?: [1-4] [05])?
cc-by-nc
  3 cc licensed under (?:a |the )?cc by nc(?: [1-4] [05])?
  2 cc spdx license identifier cc by nc [1-4] [05]
  2 creativecommons creativecommons org licenses by nc [1-4] [05]
  1 attribution creative commons attribution non ?commercial(?: [1-4] [05])?(?: international| unported| generic)?(?: licen[cs]e)?
  1 cc cc by nc(?: [1-4] [05])?
cc-by-nc-sa
  2 cc spdx license identifier cc by nc sa [1-4] [05]
  2 creativecommons creativecommons org licenses by nc sa [1-4] [05]
  1 attribution creative commons attribution non ?commercial share ?alike(?: [1-4] [05])?(?: international| unported| generic)?(?: licen[cs]e)?
  1 cc cc by nc sa(?: [1-4] [05])?
cc-by-nc-nd
  2 cc spdx license identifier cc by nc nd [1-4] [05]
  2 creativecommons creativecommons org licenses by nc nd [1-4] [05]
  1 attribution creative commons attribution non ?commercial no ?deriv(?:s|atives|ative works)(?: [1-4] [05])?(?: international| unported| generic)?(?: licen[cs]e)?
  1 cc cc by nc nd(?: [1-4] [05])?
creative-commons
  3 creative (?:licensed|released|published|available) under (?:a |the )?creative commons licen[cs]e
  1 creative creative commons licen[cs]ed?
odbl
  3 database made available under the open database license
  2 odbl spdx license identifier odbl 1 0
  2 opendatacommons opendatacommons org licenses odbl(?: 1 0)?
  1 database open database licen[cs]e(?: odbl)?
odc-by
  2 odc spdx license identifier odc by 1 0
  2 opendatacommons opendatacommons org licenses by(?: 1 0)?
  1 commons open data commons attribution licen[cs]e
pddl
  2 pddl spdx license identifier pddl 1 0
  2 opendatacommons opendatacommons org licenses pddl(?: 1 0)?
  1 commons open data commons public domain dedication(?: and)? licen[cs]e
cdla-permissive
  2 cdla spdx license identifier cdla permissive [12] 0
  1 community community data license agreement permissive(?: version)?(?: [12] 0)?
cdla-sharing
  2 cdla spdx license identifier cdla sharing 1 0
  1 community community data license agreement sharing(?: version)?(?: 1 0)?
ogl-uk
  3 government contains public sector information licensed under the open government licen[cs]e
  2 nationalarchives nationalarchives gov uk doc open government licence(?: version [123])?
  1 government open government licen[cs]e(?: v ?[123] 0)?
etalab-2
  2 etalab spdx license identifier etalab 2 0
  1 ouverte licence ouverte(?: open licence)?(?: version 2 0)?
ofl-1.1
  3 sil this font software is licensed under the sil open font license version 1 1
  2 ofl spdx license identifier ofl 1 [01](?: rfn| no rfn)?
  2 ofl scripts sil org ofl
  1 font (?:sil )?open font license(?: ofl)?(?: version)?(?: 1 1)?
psf-2
  3 python this license agreement is between the python software foundation
  2 psf spdx license identifier (?:psf|python) 2 0
  1 python python software foundation license(?: version 2)?
  1 psf psf license
php-3
  3 php this source file is subject to version 3 0[01]? of the php license
  2 php spdx license identifier php 3 0[01]?
  1 php (?:the )?php license
ruby
  2 ruby spdx license identifier ruby
  1 ruby (?:the )?ruby license
tcl
  2 tcl spdx license identifier tcl
  1 tcl tcl tk license
openssl
  3 openssl this product includes software developed by the openssl project
  2 openssl spdx license identifier openssl
  1 openssl openssl license
curl
  2 curl spdx license identifier curl
  1 curl (?:the )?curl license
postgresql
  2 postgresql spdx license identifier postgresql
  1 postgresql postgresql licen[cs]e
ms-pl
  2 ms spdx license identifier ms pl
  1 microsoft microsoft public license(?: ms pl)?
ms-rl
  2 ms spdx license identifier ms rl
  1 reciprocal microsoft reciprocal license(?: ms rl)?
vim
  2 vim spdx license identifier vim
  1 vim vim license
beerware
  3 beer if we meet some day and you think this stuff is worth it you can buy me a beer
  2 beerware spdx license identifier beerware
  1 beerware (?:the )?beerware license
ncsa
  2 ncsa spdx license identifier ncsa
  1 ncsa (?:university of illinois )?ncsa open source license
afl-3
  3 academic licensed under the academic free license version 3 0
  2 afl spdx license identifier afl [123] [012]
  1 academic academic free license
osl-3
  3 open licensed under the open software license version 3 0
  2 osl spdx license identifier osl [123] [01]
  1 open open software license(?: version)?(?: 3 0)?
cecill
  2 cecill spdx license identifier cecill(?: [12] [01]| b| c)?
  1 cecill (?:licence )?cecill(?: b| c)?(?: license)?
mulan-psl-2
  3 mulan is licensed under mulan psl v2
  2 mulanpsl spdx license identifier mulanpsl 2 0
  1 mulan mulan (?:permissive software license|psl)(?: v2)?
blueoak-1
  2 blueoak spdx license identifier blueoak 1 0 0
  1 oak blue oak model license(?: 1 0 0)?
sspl-1
  3 server under the terms of the server side public license
  2 sspl spdx license identifier sspl 1 0
  1 server server side public license(?: version 1)?
busl-1.1
  3 business use of this software is governed by the business source license
  2 busl spdx license identifier busl 1 1
  1 business business source license(?: 1 1)?
elastic-2
  2 elastic spdx license identifier elastic 2 0
  1 elastic elastic license(?: 2 0| v2)?
openrail
  3 openrail licensed under (?:a |the )?(?:creativeml |bigscience )?openrail(?: m)?(?: license)?
  1 openrail (?:creativeml |bigscience )?openrail(?: m)?
  1 responsible responsible ai license
all-rights-reserved
  3 reproduced no part of this (?:publication|work|book|document) may be reproduced
  1 reserved all rights reserved
proprietary
  3 proprietary this (?:software|document) is (?:the )?(?:proprietary|confidential)(?: and (?:proprietary|confidential))?(?: information| property)? of
  3 unauthorized unauthorized (?:copying|distribution|reproduction|use) of this (?:file|software|document) .{0,40}strictly prohibited
  1 evaluation evaluation license agreement
  1 eula (?:end user license agreement )?eula
""".strip("\n")
