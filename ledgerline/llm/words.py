"""Words that people use, from which passwords are guessed.

Whole words and stems of English and other languages written in Latin letters,
in lower case and of four letters or more, that public tokenizer vocabularies share.
"""

WORDS = frozenset(
    """
aaah aaron abandon abandoned abbas abbey abbott abby abdominal abducted abduction abdul abdullah abel aber aberdeen
abide abigail abilities ability able abnormal aboard abolish aboriginal abort abortion abortions abound about above
abra abraham abrams abre abroad abrupt abruptly absence absent absolut absolute absolutely absor absorb absorbed
absorbing absorption abstract abstraction absurd abund abundance abundant abuse abused abuses abusing abusive abyss
acad academ academia academic academics academy acceler accelerate accelerated accelerating acceleration accelerator
accent accents accept acceptable acceptance accepted accepting accepts access accessed accessibility accessible
accessing accessories accessory accident accidental accidentally accidents acclaimed accom accommod accommodate
accommodation accommodations accomp accompan accompanied accompany accompanying accompl accomplish accomplished
accomplishment accomplishments accord accordance according accordingly account accountability accountable accountant
accounted accounting accounts accredited accum accumulation accur accuracy accurate accurately accus accusations
accuse accused accuses accusing acer acha ache achie achieve achieved achievement achievements achieves achieving
achilles acho acid acids acknow acknowled acknowledge acknowledged acknowledges acknowledging aclu acne acom acoustic
acquainted acquire acquired acquiring acquis acquisition acquisitions acre acres across acrylic acted acting action
actions activ activate activated activation active actively activism activist activists activities activity actor
actors actress actresses acts actual actually acupuncture acute adam adams adapt adaptation adapted adapter adapting
adaptive added addict addicted addiction addictive addicts adding addition additional additionally additions additive
address addressed addresses addressing adds adel adelaide aden adequate adhd adhesive adidas adjacent adjust
adjustable adjusted adjusting adjustment adjustments admin administer administr administration administrative
administrator administrators admins admiral admiration admire admired admission admissions admit admits admitted
admitting adobe adoles adolescent adolescents adolf adopt adopted adopting adoption adorable adore adorned adrenaline
adrian adult adulthood adults advance advanced advancement advances advancing advant advantage advantages advent
adventure adventurer adventures adventurous advers adverse adversity advert advertis advertise advertised
advertisement advertisers advertising advice advis advise advised adviser advisers advises advising advisor advisors
advisory advoc advocacy advocate advocates aerial aero aerospace aest aesthetic aesthetics afar affair affairs affect
affected affecting affection affects affili affiliate affiliated affiliation affinity affirm affirmation afford
affordability affordable afghan afghanistan afraid africa african africans after afterlife aftermath afternoon
afterward afterwards again against aged ageing agencies agency agenda agent agents ages aggreg aggregate aggress
aggression aggressive aggressively agile agility aging agon agony agree agreed agreeing agreement agreements agrees
agric agricultural agriculture agua ahead ahhh ahmad ahmed ahora aide aided aides aids aime aimed aiming aims ainsi
airbnb airborne airbus aircraft aire aired aires airing airline airlines airplane airplanes airport airports airs
airspace airstrikes airways aisle ajax akan akbar akin akira akron alabama aladdin alam alan alarm alarming alarms
alas alaska alban albania albany albeit alber albert alberta alberto albion album albums albuquerque alchemist alchemy
alcohol alcoholic alec aleppo alert alerts alex alexa alexand alexander alexandra alexandria alexis alfred algae
algebra algeria algorithm algorithms algun alias alibaba alice alicia alien aliens align aligned alignment alike
aliment alison alive alla allah allan alle alleg allegations alleged allegedly alleges allegiance allem allen aller
allergic allergies allergy alles alleviate alley allez alliance alliances allied allies alligator allison alloc
allocate allocated allocation allow allowance allowed allowing allows alloy ally alma almighty almond almonds almost
alone along alongside alonso alors alot aloud alpha alphabet alpine alps already alright also alta altar alter altered
altern alternate alternative alternatives although altitude alto altogether altre altri alum alumin aluminium aluminum
alumni alvarez alvin always alzheimer aman amanda amar amateur amazed amazing amazingly amazon ambassador ambassadors
amber ambient ambition ambitions ambitious ambrose ambulance ambush amelia amen amendment amendments amenities amer
america american americans americas ames amid amidst amiga amigo amigos amin amino amir amis amit ammo ammunition
amnesty amon among amongst amor amos amount amounts ample amplifier amplify amplitude amps amsterdam amtrak amuse
amused amusement amusing améric anaheim anak analog analogue analy analys analyse analyses analysis analyst analysts
analyt analytical analytics analyze analyzed analyzing anarchy anatomy ancest ancestor ancestors ancestral ancestry
anche anchor anchorage anchored anchors ancient ancora anda ander andere anderen anders andersen anderson andra andre
andrea andreas andrew andrews android andromeda andy anesthesia anew anfield ange angel angela angeles angelo angels
anger angie angle angled angles anglo angola angry angst angular angus animal animals animate animated animation
animations anime anita ankara ankle ankles anna anne annex anni annie anniversary anno announ announce announced
announcement announcements announcer announces announcing annoy annoyed annoying annual annually années anomaly anon
anonymous anos another answer answered answering answers antarctic antarctica ante anten antenna anterior antes anth
anthem anthology anthony anthropology anti antib antibiotic antibiotics antibody anticip anticipate anticipated
anticipating anticipation antics antidote antioxidant antioxidants antique antis antitrust anton antonio ants anus
anxiety anxious anybody anymore anyone anything anytime anyway anyways anywhere apache apare apart apartheid apartment
apartments aper apes apex apis apocalypse apocalyptic apollo apolog apologies apologise apologize apology apost
apostle apostles appalachian appalling appar apparatus apparel apparent apparently appe appeal appealing appeals
appear appearance appearances appeared appearing appears appel append appet appetite applaud applause apple apples
appliance appliances applic applicable applicants application applications applied applies apply applying appoint
appointed appointment appointments appraisal appreci appreciate appreciated appreciation appreciative apprentice
apprentices apprenticeship appro approach approached approaches approaching appropri appropriate appropriately
appropriation approval approve approved approves approx approxim approximate approximately approximation apps april
apro apron après aptly aqua aquarium aquatic arab arabia arabian arabic arabs aram arbitr arbitrary arbitration arbor
arcade arch archae archaeological archaeologists archbishop archer archie architect architects architectural
architecture archive archived archives arctic arduino area areas aren arena arenas ares argent argentina argentine
arguably argue argued argues arguing argument arguments ariana ariel arin arise arising arist aristotle arizona
arkansas arkham arlington arma armed armen armenia armenian armies arming armor armored armory armour armoured arms
armstrong army arnold aroma aromatic arose around arra arran arrange arranged arrangement arrangements arranging array
arrays arrest arrested arresting arrests arriv arrival arrivals arrive arrived arrives arriving arrog arrogance
arrogant arrow arrows arsenal arson arte artemis artery arth arthritis arthur artic article articles articulate
artifact artifacts artificial artillery artisan artist artistic artists arts artwork asap asbestos ascension ascent
ashamed ashe ashes asheville ashley ashore ashton asia asian asians aside asked asking asks asleep aspect aspects
asphalt aspir aspirations aspire aspiring assad assange assass assassin assassinated assassination assassins assault
assaulted assaulting asse assemble assembled assemblies assembling assembly assert asses assess assessed assessing
assessment assessments asset assets asshole assign assigned assignment assignments assim assist assistance assistant
assistants assisted assisting assists associ associate associated associates association associations assorted
assortment assum assume assumed assumes assuming assumption assumptions assurance assure assured assures assy asta
aster asteroid asthma aston astonishing astounding astra astral astro astrology astronaut astronauts astronom
astronomer astronomers astronomical astronomy astros asus asylum asympt atari aten atheism atheist atheists athena
athens athlet athlete athletes athletic athletics atkins atkinson atlanta atlantic atlantis atlas atmos atmosphere
atmospheric atom atomic atoms atop atra atrocities attach attached attachment attack attacked attacker attackers
attacking attacks attain attempt attempted attempting attempts atten attend attendance attendant attended attendees
attending attends attention attic attire attitude attitudes attorney attorneys attract attracted attracting attraction
attractions attractive attracts attribute attributed attributes auburn auch auckland auction auctions audi audible
audience audiences audio audiobook audit audition auditor audrey augment augmented august augusta augustine augustus
aument aunque aunt auntie aura aurora auschwitz ausge aussi aust austerity austin austral australia australian
australians austria austrian auth authentic authentication authenticity author authored authorities authority
authorization authorized authors autism autistic auto autobiography autograph autoimmune autom automate automated
automatic automatically automation automobile automotive autonom autonomous autonomy autopsy autor autos autre autres
autumn auxiliary avail availability available avait avalanche avalon avant avatar avec aven avenger avengers avenue
aver average averaged averages averaging avery aviation avid avis aviv avocado avoid avoidance avoided avoiding avoids
avoir await awaited awaiting awaits awak awake awaken awakening awakens award awarded awarding awards aware awareness
away awesome awful awhile awkward axel axes axial axis axle azerbaijan azul azure años baba babe babies baby babylon
bach bachelor back backbone backdrop backed backend backer backers background backgrounds backing backlash backpack
backs backstage backup backward backwards backyard bacon bacter bacteria bacterial badass badge badges badly baek
baggage bagh baghdad bags bahamas bahn bahrain bail bailey bain baird bait baja bajo bake baked baker bakery baking
balance balanced balances balancing balcon balcony bald baldwin bale bali balkans ball ballard ballet ballistic
balloon balloons ballot ballots ballpark balls balm balt baltic baltimore bamboo bana banana bananas band banda
bandits bands bandwagon bandwidth bane bang bangalore banging bangkok bangl bangladesh bangs bank banker bankers
banking bankrupt bankruptcy banks banned banner banners banning bannon banquet bans banter baptism baptist baptized
bara barack barb barbara barbarian barbecue barber barbie barcel barcelona barclays bard bare barely bargain
bargaining bark barker barking barkley barley barn barnes barnett barney baron barr barracks barre barred barrel
barrels barren barrett barrier barriers barron barry bars bart bartender barton baru base baseball based baseline
baseman basement bases bash bashing basic basically basics basil basin basis basket basketball baskets bass batch bate
bates bath bathing bathroom bathrooms baths bathtub batman baton bats batt battalion batter battered batteries battery
batting battle battled battlefield battles battling bauer baum baxter bayer bayern baylor beach beaches beacon bead
beads beak beam beams bean beans bear beard bearded bearer bearing bearings bears beast beasts beat beaten beating
beatles beats beau beaut beautiful beautifully beauty beaver became because becca beck becker beckham becky become
becomes becoming bedford bedroom bedrooms beds bedtime beef been beep beer beers bees beet beethoven beetle beetles
before began begging begin beginner beginners beginning beginnings begins begs begun behalf behav behave behaved
behavi behaving behavior behavioral behaviors behaviour behavioural behind behold beiden beige beijing being beings
beirut beit bekannt belarus belfast belgian belgium belichick belie belief beliefs believe believed believer believers
believes believing bell bella belle bells belly belo belong belonged belonging belongs beloved below belt belts bench
benches benchmark bend bender bending bene beneath bened benedict benef beneficial beneficiaries benefit benefited
benefiting benefits bengal bengals benghazi benjamin benn bennett benny benson bent bentley benz bereits berg berger
berkeley berkshire berlin berman bermuda bern bernard bernardino bernie bernstein berries berry bers bert berth besch
beside besides bess best beste bestselling beta beth bethesda bethlehem betray betrayal betrayed bets betsy bett
better betting betty between bever beverage beverages beverly beware beyonce beyond bezos bian bias biased bible bibli
biblical bicycle bicycles bidding biden bids bieber bien bier bigfoot bigger biggest bigotry bihar bike bikes biking
bikini bilateral bild bile bilingual bill billboard billboards billed billie billing billion billionaire billionaires
billions bills billy binary bind binder binding bing binge bins biodiversity biography biological biologist biology
biomass biomedical bios biotech bipartisan bipolar birch bird birds birmingham birth birthday birthdays birthplace
biscuit biscuits bisexual bishop bishops bitch bitcoin bite biting bits bitter bizarre black blackberry blackburn
blackhawks blacklist blackmail blackout blacks blackwell bladder blade blades blah blair blake blame blamed blames
blaming blanc bland blank blanket blankets blasio blast blasted blaster blasting blasts blatant blaze blazers blazing
bleach bleak bleed bleeding blend blended blender blending blends bless blessed blessing blessings blew blind blinded
blindness blink bliss blitz blizzard blob bloc block blockade blockbuster blockchain blocked blocker blocking blocks
blog blogger bloggers blogging blogs blond blonde blood bloody bloom bloomberg blooming blossom blossoms blot blow
blowing blown blows blue blueberries blueberry blueprint blues bluetooth bluff blunt blur blurred blurry blush blvd
board boarded boarding boards boast boasts boat boats bobby boca bock bodies bodily body boehner boeing bogus boil
boiled boiler boiling bois boise boko bola bold boldly bolivia bolster bolt bolton bolts bomb bombay bombed bomber
bombers bombing bombings bombs bombshell bona bond bonded bonding bonds bone bones bonjour bonne bonnie bons bonus
bonuses book booked booker booking booklet bookmark books bookstore boom booming boon boone boost boosted booster
boosters boosting boosts boot booted booth booths boots booze bora bord border borderlands borders bore bored boredom
borg boring boris born borne borough borrow borrowed borrowing bose bosh bosnia boss bosses boston both bother
bothered bots bott bottle bottled bottles bottom bottoms bought boulder boulevard bounce bouncing bouncy bound
boundaries boundary bounded bounds bounty bour bourbon bout boutique bowed bowel bowen bowie bowl bowling bowls bowman
bows bowser boxed boxer boxes boxing boycott boyd boyfriend boyle boys brace bracelet bracelets braces bracket
brackets brad bradford bradley brady brag bragging braid brain brains brake brakes bram bran branch branches brand
branded branding brandon brands bras brasil brass brat braun brave bravery braves bravo brawl bray brazil brazilian
breach breaches bread break breakdown breaker breakfast breaking breakout breaks breakthrough breakup breast
breastfeeding breasts breat breath breathe breathing breathtaking bred bree breed breeding breeds brees breeze
breitbart brend brenda brendan brennan brent bret brethren brett brew brewed brewer breweries brewers brewery brewing
brexit brian bribe bribery brick bricks bride bridge bridges bridgewater brief briefed briefing briefly briefs brigade
briggs bright brighten brighter brightest brightly brightness brighton brill brilliance brilliant brilliantly bring
bringing brings brink bris brisbane brisk bristol brit britain british britney britt brittany broad broadband
broadcast broadcaster broadcasting broadcasts broader broadway broccoli brock broke broken broker brokerage brokers
brom bron broncos bronx bronze brook brooke brooklyn brooks broom bros broth brother brotherhood brothers brought brow
brown browne browns brows browse browser browsing bruce bruins bruised brunch bruno brunswick brush brushed brushes
brushing brussels brut brutal brutality brutally brute bryan bryant bryce bubble bubbles buccaneers buchanan buck
bucket buckets buckingham buckle buckley bucks bucs budapest buddha buddhism buddhist buddies budding buddy budget
budgeting budgets buds buena buenas bueno buenos buff buffalo buffer buffet buffett buffs buffy buggy bugs build
builder builders building buildings builds built bulb bulbs bulgar bulgaria bulgarian bulk bull bulldogs bullet
bulletin bullets bullied bullies bullish bullpen bulls bullshit bully bullying bump bumped bumper bumps bunch bund
bundes bundesliga bundle bundled bundles bundy bung bunk bunker bunny buns burch burden bureau burg burger burgers
burgess burglary burial buried burke burlington burma burn burned burner burnett burning burnout burns burnt burr
burst bursting bursts burton bury busan buses bush bushes busiest business businesses businessman bust busted buster
busy butcher butler butt butter butterflies butterfly button buttons butts buyer buyers buying buys buzz buzzfeed
buzzing bypass byrd byrne byron byte bytes byzantine cabbage cabe cabin cabinet cabinets cable cables cabo cabrera
cache caching cactus cade cadillac caesar cafe cafes cafeteria caffe caffeine café cage cages cain cairo caitlin cake
cakes calais calc calcium calcul calculate calculated calculation calculations calculator calculus calder caldwell
caleb calendar calendars calf calgary caliber calif california call callback calle called caller calling calls calm
calming calorie calories calves calvin cambodia cambridge camden came camel cameo camera cameraman cameras cameron
cameroon camino camouflage camp campaign campaigner campaigners campaigning campaigns campbell camper camping campo
camps campus campuses canad canada canadian canadians canadiens canal canary canberra cancel canceled cancell
cancellation cancelled cancer cancers candid candidacy candidate candidates candies candle candles candy cane canine
cann cannabis canned cannes cannon cannons cannot canoe canon canonical canopy cans cant canterbury canton canucks
canvas canyon capabilities capability capable capac capacity capcom cape capit capita capital capitalism capitalist
capitals capitol capped caps capsule capsules capt captain captains caption captions captive captivity capture
captured captures capturing cara caracter caramel caravan carb carbon carbs card cardboard cardi cardiac cardiff
cardinal cardinals cardio cardiovascular cards care cared career careers careful carefully caregiver caregivers
careless cares carey cargo carib caribbean caricature caring carl carla carlo carlos carlson carlton carly carmen
carnage carne carnegie carney carnival caro carol carolina caroline carolyn carp carpenter carpet carr carriage carrie
carried carrier carriers carries carroll carrot carrots carry carrying cars carson cart carte cartel carter cartoon
cartoons cartridge cartridges carts carve carved carving cary casa cascade case cases casey cash casino cass cassandra
cassette cassidy cast caste caster casting castle castles castro casts casual casually casualties casualty catal
catalan catalog catalogue catalonia catalunya catalyst catastrophe catastrophic catch catcher catches catching catchy
categ categor categories category cater catering cath cathedral catherine catholic catholics cathy cato cats cattle
caucus caught cauliflower causa cause caused causes causing caution cautious caval cavaliers cavalry cave caves cavity
cavs cctv cease ceasefire cecil cedar ceiling ceilings celeb celebr celebrate celebrated celebrates celebrating
celebration celebrations celebrities celebrity celery celestial celine cell cellar celle cellphone cells cellular
celsius celtic celtics celui cement cemetery cena censor censored censorship census cent center centered centers
central centre centres centro cents centuries century ceos ceramic cerca cere cereal cerebral ceremon ceremonial
ceremonies ceremony cert certain certainly certainty certificate certificates certification certified cervical cess
cette chad chain chained chains chair chaired chairman chairs chak chakra chal chalk chall challeng challenge
challenged challenger challengers challenges challenging cham chamber chamberlain chambers champ champagne champion
champions championship championships chan chance chancellor chances chand chandler chandra chanel chang change changed
changer changes changing channel channels chant chanting chants chao chaos chaotic chap chapel chapman chapter
chapters chaque char character characteristic characteristics characterized characters charcoal charge charged charger
chargers charges charging charisma charismatic charitable charities charity charl charles charleston charlie charlotte
charlottesville charm charming charms charred chart charter charts chase chased chaser chasing chassis chat chats
chattanooga chatter chatting chau chavez cheap cheaper cheapest cheat cheated cheating check checked checking
checklist checkout checkpoint checks cheddar cheek cheeks cheer cheered cheerful cheering cheers cheese cheesecake
cheesy chef chefs chel chelsea chem chemical chemicals chemist chemistry chemotherapy chen cheney cheng chennai cher
cherish cherished cherokee cherry cheryl ches chess chest chester chev chevrolet chevron chevy chew chewing chewy chez
chia chic chicago chick chicken chickens chicks chief chiefs child childcare childhood childish children chile chilean
chili chill chilled chilli chilling chills chilly chimney chin china chinatown chinese ching chip chips chloe
chocolate chocolates choi choice choices choir choke choked choking cholesterol chong choose chooses choosing chop
chopped chopping chops chor chord chords choreography chores chorus chose chosen chou chow chris christ christensen
christian christianity christians christie christina christine christmas christopher christy chrom chrome chron
chronic chronicle chronicles chrysler chuck chuckle chun chung chunk chunks chunky church churches churchill ciao
cidade cider cigar cigarette cigarettes cigars cilantro cincinnati cinco cinderella cindy cine cinema cinematic
cinnamon circa circle circles circling circuit circuits circul circular circulated circulating circulation circum
circumstances circus cisco citadel citation cite cited cites cities citing citiz citizen citizens citizenship citrus
city ciudad civic civil civilian civilians civilization clad claim claimed claiming claims clair claire clam clamp
clams clan clancy clans clap clara clare clarence clarify clarity clark clarke clarkson clash clashes class classe
classes classic classical classics classification classified classmate classmates classroom classrooms classy claud
claude claudia claus clause claw claws clay clayton clean cleaned cleaner cleaners cleaning cleans cleanse cleansing
cleanup clear clearance cleared clearer clearing clearly clears clement clemson clergy cleric clerk cleveland clever
click clicked clicking clicks client clients cliff clifford cliffs climate climates climax climb climbed climbers
climbing climbs clinch cling clinic clinical clinicians clinics clint clinton clip clipped clippers clipping clips
clique clive cloak clock clocks clockwise clockwork clone clones clos close closed closely closer closes closest
closet closing closure closures cloth clothes clothing cloud clouds cloudy clover clown club clubhouse clubs clue
clueless clues cluster clusters clutch clutter clyde cnbc coach coached coaches coaching coal coalition coast coastal
coaster coastline coasts coat coated coating coats cobb cobra coca cocaine coco cocoa coconut code coded codes coding
cody coefficient coefficients coeur coffee coffin cognition cognitive cohen coherent cohort coil coin coinc
coincidence coins coke cola colbert cold colder cole coleman coli colin coliseum coll collab collabor collaborate
collaborated collaborating collaboration collaborations collaborative collaborator collaborators collagen collapse
collapsed collapses collar collateral colle colleague colleagues collect collected collecting collection collections
collective collectively collector collectors collects colleg college colleges collegiate collide collins collision
collusion colo cologne colomb colombia colombian colon colonel colonial colonialism colonies colony color colorado
colored colorful coloring colors colossal colossus colour coloured colourful colours colt colts columb columbia
columbus column columnist columns coma comb combat combating combination combinations combine combined combines
combining combo combos combustion comcast come comeback comed comedian comedians comedic comedy comenz comer comes
comet comey comfort comfortable comfortably comforting comfy comic comics comin coming comm command commanded
commander commanders commanding commandments commando commands comme commemorate commence commenced commencement
comment commentary commentator commented commenting comments commer commerce commercial commercials commission
commissioned commissioner commissioners commissions commit commitment commitments commits committed committee
committees committing commod commodities commodity commodore common commonly commons commonwealth comms commun
communal communicate communication communications communion communism communist communities community commute commuter
commuters commuting como comp compact compan companies companion companions company compar comparable comparative
compare compared compares comparing comparison comparisons compartment compass compassion compassionate compat
compatibility compatible compelled compelling compens compensation compet compete competed competence competency
competent competing competition competitions competitive competitiveness competitor competitors compilation compile
compiled compiler compl complain complained complaining complains complaint complaints complement complementary
complet complete completed completely completes completing completion complex complexes complexion complexity
compliance compliant complic complicated complications compliment complimentary compliments comply compon component
components comport compos compose composed composer composers composing composite composition compositions compost
compound compounds compr comprehend comprehensive comprend compress compressed compression compressor compris comprom
compromise compromised compromising compt compte compton compulsory comput computation compute computed computer
computers computing comrade comrades comun conan conce concealed conceded conceived concent concentrate concentrated
concentration concept conception conceptions concepts conceptual concer concern concerned concerning concerns concert
concerts concession concessions conclude concluded concludes conclusion conclusions concord concrete concussion condem
condemn condemned condemns condition conditional conditioned conditioner conditioning conditions condo condolences
condom condoms condos condu conduct conducted conducting conductor conducts cone cones conf confeder confederate
confederation confer conference conferences confess confession confessions confidence confident confidential config
configuration configurations configure configured confined confirm confirmation confirmed confirming confirms conflict
conflicting conflicts conform confront confrontation confuse confused confusing confusion cong congestion congo congr
congrats congratulate congratulated congratulations congreg congregation congress congressional congressman
conjunction conn connect connected connecticut connecting connection connections connie connor conoc conor conqu
conquer conquered conquering conquest conrad cons conscience conscious consciously consciousness conse consecut
consecutive consensus consent consequ consequence consequences conserv conservation conservative conservatives
conserve consid consider considerable considerably consideration considerations considered considering considers
consist consisted consistency consistent consistently consisting consists consolation console consoles consolid
consolidation consortium conspir conspiracy const constable constant constantine constantly constants constellation
constitu constituency constituents constitution constitutional constraint constraints constru construct constructed
constructing construction constructive constructor consulate consult consultancy consultant consultants consultation
consultations consulting consum consume consumed consumer consumers consuming consumption cont contact contacted
contacts contagious contain contained container containers containing contains contaminated contamination conte
contempl contemplating contempor contemporary contempt conten contender contenders content contents contest contestant
contestants contested contests context contin continent continental continents conting contingent continu continually
continuation continue continued continues continuing continuity continuous continuously continuum contour contr contra
contract contracting contractor contractors contracts contrad contrary contrast contrasting contre contribute
contributed contributes contributing contribution contributions contributor contributors contro control controlled
controller controllers controlling controls controvers controversial controversy conv conve conven convenience
convenient conveniently convention conventional conventions conver convergence convers conversation conversations
conversion conversions convert converted converter convertible converting converts convex convey convicted conviction
convictions convin convince convinced convincing convoy conway cook cooke cooked cooker cookie cookies cooking cooks
cool cooled cooler coolest cooling coop cooper cooperate cooperation cooperative coord coordinate coordinated
coordinates coordinating coordination coordinator cope copenhagen copied copies coping copper cops copy copying
copyright coral corbyn cord cords core cores corey coriander corinthians cork corn cornell corner corners cornerstone
cornwall coron corona coronary coroner corp corpor corporate corporation corporations corps corpse corpus corre
correct corrected correction correctional corrections correctly correl correlation correspond correspondence
correspondent corresponding corresponds corrid corridor corro corrosion corrupt corruption corsair cortex corvette
cory cosby cose cosmetic cosmetics cosmic cosmos cosplay cost costa costco costing costly costs costume costumes cott
cottage cotton couch cough could couldn coulter council councillor councillors councils counsel counseling counselling
counselor counselors count countdown counted counter counterfeit counterpart counterparts counters counties counting
countless countries country countryside counts county coup coupe couple coupled couples coupling coupon coupons
courage courageous courier cours course courses court courtesy courthouse courtney courtroom courts courtyard cous
cousin cousins cove covenant cover coverage covered covering covers covert coveted covid coward cowboy cowboys
coworkers cows coyotes cozy crab crabs crack crackdown cracked crackers cracking cracks cradle craft crafted crafting
crafts craig craigslist crane crank crap crappy crash crashed crashes crashing crate crater crates crave craving
crawford crawl crawling cray craziest crazy cream creams creamy crease creat create created creates creating creation
creations creative creativity creator creators creature creatures cred credentials credibility credible credit
credited credits cree creed creek creep creeping creeps creepy crescent crest crew crews crib cricket cried cries
crime crimea crimes criminal criminals crimson cringe cris crises crisis crisp crispy crist cristo crit criteria
criterion critic critical critically criticism criticize criticized critics critique croatia croatian crochet
crocodile crooked crop cropped crops crore crosby cross crossed crosses crossing crossings crossover crouch crow crowd
crowded crowdfunding crowds crowley crown crowned crucial crude cruel cruelty cruise cruiser cruising crumble crumbs
crunch crunchy crusade crusader crush crushed crusher crushing crust cruz crying crypt cryptic crypto cryptocurrencies
cryptocurrency cryst crystal crystals cthulhu cuando cuatro cuba cuban cube cubes cubic cubs cucumber cucumbers cuenta
cues cuff cuisine culinary cull cullen culprit cult cultiv cultivate cultivated cultivation cultural culturally
culture cultured cultures cumin cumulative cunningham cuomo cupboard cupcake cupcakes cups curated curator curb curd
cure cured cures curfew curing curios curiosity curious curl curled curling curls curly currencies currency current
currently currents curriculum curry curse cursed cursor curt curtain curtains curtis curve curved curves cushion
custard custody custom customer customers customizable customization customize customized customs cute cutest cutler
cuts cutter cutting cyber cyberpunk cybersecurity cyborg cycle cycles cycling cyclist cyclists cylinder cylinders
cynthia cyprus cyrus czech dabei daca daddy dads daesh dagger dahl daily dairy daisy dakota dalai dale dall dalla
dallas dalton daly damage damaged damages damaging damascus dame damian damien damit damn damned damon damp dams dana
dance danced dancer dancers dances dancing dane dang danger dangerous dangerously dangers dani daniel danielle daniels
danish dank danny dans dante dare daredevil dares dari daring darius dark darker darkest darkness darling darn darrell
darren dart darth dartmouth darts darwin daryl dash dashboard data database databases dataset datasets date dated
dates dating dato daughter daughters dave david davidson davies davis dawn dawson daylight days daytime dayton daytona
dazzling dead deadliest deadline deadlines deadly deadpool deaf deal dealer dealers dealership dealing deals dealt
dean dear dearly death deaths debate debates debating debbie debit deborah debris debt debts debug debut debuted
decade decades decay deceased december decent decentralized deception decid decide decided decides deciding decimal
decis decision decisions decisive deck decker decks declar declaration declare declared declares declaring decline
declined declines declining decomposition decor decorate decorated decorating decoration decorations decorative decre
decrease decreased decreasing decree dedic dedicate dedicated dedication deed deeds deemed deep deeper deepest deeply
deer defamation default defeat defeated defeating defeats defect defects defence defend defended defender defenders
defending defends defens defense defenseman defenses defensive defiance defiant deficiency deficit defin define
defined defines defining definit definite definitely definition definitions definitive deforestation defy degener
degli degradation degree degrees deity deja dela delaware delay delayed delaying delays dele deleg delegate delegates
delegation delete deleted deleting delhi deliber deliberate deliberately delicate delicious delight delighted
delightful deline deliver delivered deliveries delivering delivers delivery dell della delle dels delta delusional
deluxe delve demand demanded demanding demands dementia demi demise demo democr democracy democrat democratic
democrats demographic demol demolished demolition demon demonic demons demonstrate demonstrated demonstrates
demonstrating demonstration demonstrations demonstrators demos dempsey dems denen deng denial denied denies denim
denis denise denmark dennis denomin denote dens dense density dent dental dentist dentro denver deny denying depart
departed departing department departments departure depend dependence dependencies dependency dependent depending
depends depicted depicting depiction depicts deploy deployed deploying deployment deport deportation deported depos
deposit deposits depot depress depressed depressing depression deprivation deprived dept depth depths depuis deputies
deputy derby dere derek deren deriv derivative derive derived derni dernier derrick ders desarroll descend descendants
descending descent describe described describes describing description descriptions desde desen desert deserted
deserve deserved deserves deserving design designated designation designed designer designers designing designs
desirable desire desired desires desk desks desktop desmond despair desper desperate desperately despicable despite
después dess dessert desserts desses dest destac destin destination destinations destined destiny destro destroy
destroyed destroyer destroying destroys destruction destructive detached detail detailed detailing details detained
detect detected detecting detection detective detectives detector detectors detention deter determ determin
determination determine determined determines determining detox detroit detta dette deus deutsch deutsche deutschen
deutschland deux deuxième devast devastated devastating devastation develop developed developer developers developing
development developmental developments develops deven devi device devices devient devil devils devin devo devon devops
devos devoted devotees devotion devs dexter dhabi dharma diabetes diabetic diablo diagn diagnose diagnosed diagnosis
diagnostic diagonal diagram dial dialect dialog dialogue dialogues diameter diamond diamonds dian diana diane dianne
diaper diapers diary dias diaz dice dick dickens dict dictator dictatorship dictionary didn didnt died diego dies
diese diesel diesem dieser diet dietary diets difer diff differ difference differences different differential
differentiate differently difficult difficulties difficulty diffusion diffé différent digest digestion digestive
digging digit digital digitally digits dignity digo digs dilemma dill dillon dime dimension dimensional dimensions
dimin diner ding dings dining dinner dinners dino dinosaur dinosaurs dion dios dioxide diplom diploma diplomacy
diplomat diplomatic diplomats dipped dipping dips dire direct directed directing direction directional directions
directive directly director directors directory directs dirig dirk dirt dirty disabilities disability disable disabled
disadvantaged disag disagree disappe disappear disappearance disappeared disappearing disappears disappoint
disappointed disappointing disappointment disaster disasters disastrous disc discarded discharge discipl disciples
disciplinary discipline disciplines disclaimer disclose disclosed disclosure disco discomfort discord discount
discounted discounts discour discourse discover discovered discoveries discovering discovers discovery discret
discrete discrimination discs discuss discussed discusses discussing discussion discussions disease diseases disgrace
disgu disguise disguised disgusted disgusting dish dishes dishwasher disk dislike dism dismiss dismissal dismissed
disney disneyland disorder disorders dispar disparities dispatch dispers displ displaced displacement display
displayed displaying displays dispon dispos disposable disposal disput dispute disregard disrespect disrespectful
disrupt disrupted disrupting disruption disruptive diss disse dissent dissertation dist distance distances distant
distilled distinct distinction distinctive distingu distinguish distinguished distortion distract distracted
distraction distress distressed distribute distributed distributing distribution distributions distributor
distributors district districts disturb disturbance disturbed disturbing ditch dive diver divergence divers diverse
diversion diversity diverted dives divid divide divided dividend dividends dividing divine diving divinity divis
division divisions divor divorce divorced dixon dizzy django dmitry doch dock docker docking docks docs doctor
doctoral doctors doctrine document documentaries documentary documentation documented documenting documents dodd dodge
dodgers does doesn doesnt dogs doin doing doit doll dollar dollars dolls dolph dolphin dolphins domain domains dome
domestic domin dominance dominant dominate dominated dominates dominating domination dominic dominican dominion dona
donald donate donated donating donation donations donde done donetsk dong donkey donna donne donor donors donovan dont
donut donuts doodle doom doomed doomsday door doors doorstep doorway dope doping dorm dorothy dors dortmund dose doses
dossier dost dota dots dotted double doubled doubles doubling doubt doubts doug dough douglas dove dover down downed
downfall downhill downing download downloadable downloaded downloading downloads downs downside downstairs downstream
downt downtime downtown downward doyle dozen dozens dprk dracula draft drafted drafting drafts drag dragged dragging
dragon dragons drain drainage drained drains drake dram drama dramas dramatic dramatically drank draped drastic
drastically draw drawer drawers drawing drawings drawn draws dread dreaded dreadful dream dreamed dreaming dreams dred
dres dresden dress dressed dresses dressing drew drie dried dries drift drifting drill drilled drilling drills drin
drink drinking drinks drip dripping drive driven driver drivers drives driveway driving drizzle droid droit drone
drones drop dropbox dropped dropping drops drought drove drown drowned drowning drug drugs druid drum drummer drums
drunk drunken drupal dryer drying dual dubai dubbed dublin duchess duck ducks duct dude dudes dudley duel dues duff
duffy duke dull dumb dummy dump dumped dumping dumplings dumps duncan dungeon dungeons dunham dunk dunn dunno
duplicate dura durability durable durant durante duration durch durham during dusk dust dustin dusty dutch duterte
duties duty dvds dwarf dwell dwelling dwight dyed dying dylan dynam dynamic dynamics dynamo dynasty dysfunction
dysfunctional dystopian début départ dévelop développ each eager eagerly eagle eagles earbuds earl earlier earliest
early earn earned earnest earning earnings earns earrings ears earth earthqu earthquake earthquakes ease easier
easiest easily easing east easter eastern easy eaten eater eating eaton eats ebay ebenfalls ebola ebook eccentric echo
echoes eclectic eclipse ecological ecology econ econom economic economical economically economics economies economist
economists economy ecosystem ecosystems ecstasy ecstatic ecuador eddie eddy eden eder edgar edge edged edges edible
edinburgh edison edit edited editing edition editions editor editorial editors edits edmonton edmund eduardo educate
educated education educational educator educators edward edwards edwin eerie eerste efect effect effective effectively
effectiveness effects efficacy efficiency efficient efficiently effort effortlessly efforts efter eggplant eggs egypt
egyptian eigen eight eighteen eighth eighty einem einen einer eines eing einstein eisen eisenhower either elabor
elaborate elaine elas elastic elbow elder elderly elders eldest eleanor elect elected election elections electoral
electric electrical electricity electro electromagnetic electron electronic electronics elegance elegant element
elementary elements elena elephant elephants elevate elevated elevation elevator eleven elias elic eligibility
eligible elijah eliminate eliminated eliminating elimination eliot elise elite elites elixir elizabeth ella ellas elle
ellen eller elles elli ellie elliot elliott ellis ellison ello ellos elmo elon elsa else elsewhere elusive elves elvis
email emailed emails eman emanuel embar embargo embark embarrass embarrassed embarrassing embarrassment embassy embed
embedded ember emblem embod embrace embraced embraces embracing embroidery emer emerald emerge emerged emergence
emergencies emergency emerges emerging emerson emil emily emin eminem eminent emir emirates emission emissions emit
emma emmanuel emmy emoji emotion emotional emotionally emotions empathy emperor emphas emphasis empire empires employ
employed employee employees employer employers employment empower empowered empowering empowerment empress empty
enable enabled enables enabling enca enchanted enclosed enclosure encoding encore encounter encountered encounters
encour encourage encouraged encouragement encourages encouraging encrypted encryption encuent encuentra encyclopedia
endangered ende endeavor endeavors endeavour ended endemic ender ending endings endless endlessly endorse endorsed
endorsement endorsing endpoint ends endurance endure enduring enemies enemy ener energ energetic energies energized
energy enforce enforced enforcement engage engaged engagement engaging engine engineer engineered engineering
engineers engines england english engraved enhance enhanced enhancement enhances enhancing enix enjoy enjoyable
enjoyed enjoying enjoyment enjoys enlightened enlightenment enlisted enorm enormous enough enrich enriched enrichment
enrique enroll enrolled enrollment ense ensemble enslaved ensuite ensure ensures ensuring enter entered entering
enterprise enterprises enters entertain entertained entertaining entertainment enthus enthusi enthusiasm enthusiast
enthusiastic enthusiasts entire entirely entirety entities entitled entity entonces entrance entre entrepreneur
entrepreneurial entrepreneurs entrepreneurship entries entropy entry ents envelope environ environment environmental
environmentally environments envision envoy envy enzyme enzymes epic epidemic epilepsy episcopal episode episodes
epsilon epstein equal equality equally equals equation equations equilibrium equip equipment equipo equipped equitable
equity equival equivalent eradicate eran eras erase erased erdogan erected eres erfolg eric erica erie erik erin
ernest ernst erosion erotic error errors ersch erste ersten erupted eruption escal escape escaped escapes escaping
escort escorted españ españa espec especial especially esper espionage espn esports espresso esque essa essay essays
esse essen essence essential essentially essentials essere essex esta estab estaba establish established establishing
establishment estad estado estados estar estas estate estates este esteem esteemed esther estim estimate estimated
estimates estimation esto estonia estud etched etern eternal eternity ethan ethanol ethereum ethernet ethic ethical
ethics ethiopia ethiopian ethnic ethnicity ethos etiquette etsy eugene euro europ europa europe european europeans
euros eurozone evacuated evacuation eval evalu evaluate evaluated evaluating evaluation evan evangel evangelical evans
evasion even evening evenings evenly event evento events eventual eventually ever everest everett everlasting everton
every everybody everyday everyone everything everytime everywhere eviction evidence evident evil evolution
evolutionary evolve evolved evolving exact exactly exagger exam examination examine examined examiner examines
examining example examples exams excavation exceed exceeded exceeding exceeds excel excell excellence excellent except
exception exceptional exceptionally exceptions excerpt excess excessive exchange exchanged exchanges exchanging excit
excited excitement exciting exclude excluded excluding exclus exclusion exclusive exclusively excuse excuses exec
execut execute executed execution executive executives exempl exemplary exemple exempt exemption exerc exercise
exercises exercising exhaust exhausted exhausting exhaustion exhib exhibit exhibiting exhibition exhibitions exhibits
exile exist existe existed existence existential existing exists exit exited exiting exits exodus exotic expand
expanded expanding expands expans expansion expansive expect expectation expectations expected expecting expects exped
expedition expelled expend expenditure expense expenses expensive exper experi experience experienced experiences
experiencing experiment experimental experimenting experiments expert expertise experts expire expired expires explain
explained explaining explains explan explanation explanations explicit explicitly explo explode exploded explodes
exploding exploit exploited exploration explore explored explorer explorers explores exploring explos explosion
explosions explosive explosives expo exponent export exporting exports expos expose exposed exposes exposing
exposition exposure express expressed expresses expressing expression expressions expressive exquisite extend extended
extending extends extension extensions extensive extensively extent exterior extern external extinct extinction extra
extract extracted extraction extracts extraord extraordinary extras extrem extreme extremely extremism extremist
extremists eyebrow eyebrows eyed eyeing eyelashes eyeliner eyes eyeshadow eyewitness ezekiel ezra fabric fabricated
fabrication fabrics fabulous facade face facebook faced faces facial facil facilitate facilitated facilitating
facilities facility facing fact faction factor factories factors factory facts factual faculty fade faded fades fading
fail failed failing fails failure failures faint fair faire fairfax fairly fairness fairy fait faith faithful fake
falcon falcons fall fallen falling fallon fallout falls false falsely fame famed famil familia familiar familie
families famille family famine famous famously família fanatic fanbase fancy fandom fang fans fantastic fantasy farage
fare fares farewell fargo farm farmer farmers farming farmland farms farrell fart farther fascinated fascinating
fascism fascist fascists fashion fashionable fashioned fast faster fastest fasting fatal fatalities fatally fate
father fathers fatigue fats fatty fault faults faulty faust faux favor favorable favored favorite favorites favors
favour favourite favourites fear feared fearless fears feast feat feather feathers feature featured features featuring
febru february feder federal federation fedex fedora feds feed feedback feeder feeding feeds feel feeling feelings
feels fees feet feinstein feld feldman felipe felix feliz fell fella fellas fellow fellows fellowship felony felt fema
female females femin feminine feminism feminist feminists femme fence fences fencing fender feng fera feral ferdinand
fergus ferguson fermentation fermented fern fernandez fernando ferrari ferry fert fertile fertility fertilizer fest
festa festival festivals festive festivities fetal fetch fetus feud fever fewer fiance fiasco fiat fiber fibers fibre
fica fiction fictional fide fidel fidelity field fielder fielding fields fier fierce fiercely fiery fiesta fifa
fifteen fifth fifty fight fighter fighters fighting fights figure figured figures figuring fiji filament file filed
files filing filip filipino fill filled filler filling fills film filmed filming filmmaker filmmakers filmmaking films
fils filter filtered filtering filters filthy filtration final finale finalists finalized finally finals finance
finances financial financially financing finch find finder finding findings finds fine fined finely finer fines finest
fing finger fingerprint fingers finish finished finishes finishing finite finland finn finnish finns fino fins fiona
fire firearm firearms fireball fired firefighter firefighters firefly firefox fireplace fires fireworks firing firm
firmly firms firmware first fiscal fischer fish fisher fisheries fisherman fishermen fishes fishing fishy fist fitness
fits fitted fitting fitz fitzgerald fitzpatrick five fixed fixes fixing fixture fixtures flag flagged flags flagship
flair flake flakes flame flames flaming flank flap flare flares flash flashback flashbacks flashes flashing flashlight
flask flat flats flattering flavor flavored flavorful flavors flavour flavours flaw flawed flawless flaws fled flee
fleeing fleet fleming flesh fletcher flew flex flexibility flexible flick flickr flies flight flights flint flip
flipped flipping flips flirt flirting float floating floats flock flood flooded flooding floods floor floors flop
floppy flor flora floral floren florence flores florida floss flour flourish flow flower flowering flowers flowing
flown flows floyd fluct fluctuations fluent fluff fluffy fluid fluids fluorescent flush flute flux flyer flyers flying
flynn foam focal focus focused focuses focusing foes foil fold folded folder folding folds foley foliage folk folklore
folks follow followed follower followers following follows folly fonction fond font fonts food foods fool fooled
foolish fools foot footage football footballer footprint footprints footsteps footwear foram forbes forbidden force
forced forces forcing ford fore forecast forecasting forecasts forefront foreground forehead foreign foreigners
foremost forensic forest forestry forests forever forge forged forget forgetting forgive forgiven forgiveness forgot
forgotten fork forks form forma formal formally format formation formations formats forme formed former formerly
formidable forming forms formula formulated forrest fort forte forth forthcoming fortified fortnight fortnite fortress
fortunate fortunately fortune fortunes forty forum forums forward forwards foss fossil fossils foster fostering foto
fotos fought foul found foundation foundations founded founder founders founding fountain four fourteen fourth fowler
fracking fract fraction fracture fractured fractures fragile fragment fragments fragrance fragrant frame framed frames
framework frameworks framing fran franc france frances franch franchise francis francisco franco francois frank
franken frankenstein frankfurt frankie franklin frankly franks franz français française fraser fraternity fraud
fraudulent frauen fray frazier freak freaked freakin freaking fred freddie freddy freder frederick free freed freedom
freedoms freelance freely freeman freestyle freeway freeze freezer freezing freight french frenzy frequ frequencies
frequency frequent frequently fresh freshly freshman freshmen freshwater fresno fret freud frey frick friction friday
fridays fridge fried friedman friedrich friend friendly friends friendship friendships fries fright frightened
frightening fringe fritz frog frogs from front frontal frontier frontline frontman fronts frost frosting froze frozen
fruit fruitful fruits frustrated frustrating frustration frying fucked fucking fuego fuel fueled fueling fuelled fuels
fueron fugitive fuji fukushima fulfill fulfilled fulfilling fulfillment full fuller fullest fully fulton fumble
function functional functionality functioning functions fund fundament fundamental fundamentally fundamentals funded
funding fundraiser fundraising funds funeral fungi fungus funk funky funnel funniest funny furious furnace furnished
furniture furry further furthermore fury fuse fused fusion fuss future futures futuristic fuzz fuzzy först gaal gabe
gabriel gadget gadgets gael gaga gaia gain gained gaining gains galactic galax galaxies galaxy gale galileo gall
gallagher galleries gallery gallon gallons gamble gambling game gameplay gamer gamergate gamers games gaming gamma
gandhi gang gangs gangster gaps garage garbage garcia gard garde garden gardening gardens gardner gareth garfield
garland garlic garment garments garmin garner garrett garrison garry gars gary gases gasoline gasp gate gates gateway
gather gathered gathering gatherings gathers gators gauge gauntlet gaussian gave gavin gays gaza gaze gazette gazing
gear gearbox geared gearing gears gebru geek geez gegen gels gemini gems gender gene gener general generally generals
generate generated generates generating generation generational generations generator generators generic generosity
generous generously genes genesis genetic genetically genetics geneva genie genital genius genocide genom genome
genomic genre genres gens gent gente gentle gentleman gentlemen gently genuine genuinely genus geoff geoffrey
geographic geographical geography geological geology geometric geometry georg george georgetown georgia gera gerald
gerard geri german germans germany germs gerrard gerry gesch geschichte gest gesture gestures gets gettin getting
getty ghana ghee ghetto ghost ghostbusters ghosts gian giant giants gibbs gibraltar gibson gideon gift gifted gifts
gigantic giggles gigs gilbert giles gill gillespie gilmore gilt gimme gina ging ginger gins giorn giorno giovanni
giraffe girl girlfriend girlfriends girls gist github giuliani give giveaway giveaways given gives giving glacier
glaciers glad gladiator gladly glam glamorous glance gland glare glas glasgow glass glasses glaze gleich glen glenn
glide glimpse glitch glitter global globalization globally globe glock gloom gloomy gloria glorious glory gloss glossy
glove glover gloves glow glowing glucose glue glued gluten gmail gnome goal goalie goalkeeper goals goaltender goat
goats goblin goddamn goddard goddess gods godzilla goes goff goggles goin going goku gold goldberg golden goldman golf
gomez gone gong gonna gonzalez good goodbye goodies goodman goodness goodnight goods goodwill goodwin goofy google
goose goosebumps gopro gordon gore gorge gorgeous gorilla gosh gospel gossip gotcha goth gotham gothic gott gotta
gotten gould gouvernement gover govern governance governed governing government governmental governments governor
governors gown grab grabbed grabbing grabs grace graceful gracias gracious grad grade graded graders grades gradient
grading gradu gradual gradually graduate graduated graduates graduating graduation graffiti graft graham grail grain
grains gram grammar grammy grams gran grand grandchildren granddaughter grande grandes grandfather grandma grandmother
grandpa grandparents grandson granger granite granny grant granted grants grape grapes graph graphene graphic
graphical graphics graphs gras grasp grass grasses grassroots grateful gratitude grave gravel graves graveyard
gravitational gravity gravy gray grayson grazing grease greasy great greater greatest greatly greatness gree greece
greed greedy greek greeks green greenberg greene greenhouse greenland greenpeace greens greenwich greenwood greet
greeted greeting greetings greets greg gregg gregory gren grenade grew grey grid grids grief grieving griff griffin
griffith grill grille grilled grilling grim grimes grimm grin grind grinder grinding grip gripping grips grit gritty
grizz grizzlies groceries grocery groom grooming groot groove grooves gros gross ground groundbreaking grounded
grounds groundwater group groupe groups grove grow growers growing grown grows growth gruesome grund grupo guam guan
guarante guarantee guaranteed guarantees guard guarded guardian guardians guarding guardiola guards guatemala
gubernatorial gucci guerra guerre guerrero guerrilla guess guessed guesses guessing guest guests guidance guide guided
guidelines guides guiding guild guilt guilty guin guinea guinness guise guitar guitarist guitars gujarat gulf gull
gummy gundam gunman gunmen gunn guns gunshot gupta guru gust gusta gustav gusto gutierrez guts guys gwen gymnastics
général haar haas haben haber habit habitat habitats habits había hace hacer hacia hack hacked hacker hackers hacking
hacks hadi hadn hague haha hahah hahaha hahn hail hailed hair haircut hairs hairstyle hairy haiti haitian hale haley
half halftime halfway halifax hall hallelujah hallmark halloween halls hallway halo halt hamas hamburg hamburger
hamilton hamm hammer hammered hammond hampshire hampton hamstring hana hand handbook handed handful handheld handicap
handing handle handled handler handles handling handmade hands handshake handsome handwriting handwritten handy hang
hangar hanged hanger hanging hangs hani hank hanna hannah hannibal hannity hanno hans hansen hanson happen happened
happening happens happier happiest happily happiness happy haram harass harassed harassment harbaugh harbor harbour
hard harden harder hardest harding hardly hardship hardware hardy hare hari harlem harley harm harmed harmful harmless
harmon harmony harms harness harold harp harper harriet harrington harris harrison harry harsh hart hartford harvard
harvest harvested harvesting harvey hasan hash hashtag hashtags haskell hasn hassan hassle hasta hastings hatch
hatched hate hated hateful haters hates hath hating hatred hats hatte haul hauled haunt haunted haunting haupt haus
havana have haven havia having havoc hawai hawaii hawaiian hawk hawking hawkins hawks haya hayat hayden hayes hayward
hazard hazardous hazards haze hazel hazrat hdmi head headache headaches headed header headers heading headlights
headline headlines headphone headphones headquarters heads headset heal healed healer healing heals health healthcare
healthier healthy heap hear heard hearing hearings hears heart heartbeat heartbreaking heartfelt hearthstone hearts
hearty heat heated heater heath heather heating heats heaven heavenly heavens heavier heaviest heavily heavy
heavyweight hebdo hebrew hecho heck hectares hector hedge heed heeft heel heels hefty hehe heidi height heights hein
heir heirs heisman heist hela held hele helen helena helicopter helicopters helium hell heller hello helm helmet
helmets help helped helper helpers helpful helping helpless helps helsinki hemisphere hemp hence henderson hendricks
henri henry hepatitis hera herald herb herbal herbert herbs hercules herd here heritage herman hermes hermione hern
hernandez hero heroes heroic heroin heroine herr herrera hers herself hertz hesitate hess heter heute hezbollah hiatus
hicks hidden hide hideous hides hiding hier hierarchy higgins high higher highest highland highlander highlands
highlight highlighted highlighter highlighting highlights highly highness highs highway highways hijab hike hikers
hikes hiking hilar hilarious hill hillary hills hilton himself hina hind hindi hindu hindus hint hints hips hire hired
hires hiring hiro hiroshima hispanic hist histor historia historian historians historic historical historically
histories history hitch hitler hitman hits hitter hitters hitting hive hmmm hoax hobbies hobbit hobby hockey hoff
hoffman hogan hogwarts hola hold holden holder holders holding holdings holds hole holes holiday holidays holiness
holistic holland hollande hollow holly hollywood holmes holocaust holt holy homage home homebrew homegrown homeland
homeless homelessness homem homemade homeowner homeowners homepage homer homers homes hometown homework homicide homme
hommes homo homophobia homophobic homosexual homosexuality homs honda honduras hone honest honestly honesty honey
honeymoon hong honolulu honor honorable honorary honored honoring honors honour honoured hood hoodie hoof hook hooked
hooks hoop hoops hoover hope hoped hopeful hopefully hopeless hopes hoping hopkins hopped hopping hops hora horde
horizon horizons horizontal hormone hormones horn hornets horns horny horowitz horrible horribly horrific horrifying
horror horrors horse horsepower horses hort horton horus hose hosp hospital hospitality hospitalized hospitals host
hostage hosted hostel hostile hosting hosts hotel hotels hotline hotter hottest hound hour hourly hours house housed
household households houses housing houston hover hovering howard howe howell however hsbc html http https huang
huawei hubbard hubble hubs huckabee hudson huff huge hugely hugged hugging hugh hughes hugo hugs hulk hull hulu human
humane humanitarian humanities humanity humans humble humbled hume humid humidity humility humor humorous humour hump
hundred hundreds hung hungarian hungary hunger hungry hunt hunted hunter hunters hunting huntington hunts hurd hurdle
hurdles hurricane hurricanes hurry hurt hurting hurts husband husbands hussain hussein hustle hutch hutchinson hybrid
hyde hydra hydrated hydration hydraulic hydro hydrogen hygiene hype hyped hyper hypertension hypocrisy hypothes
hypothesis hysteria hysterical hyun hyundai hyung ibrahim iceberg iced iceland icelandic icing icon iconic icons idaho
idea ideal ideally ideals ideas ident identical identification identified identifier identifies identify identifying
identities identity ideology idiot idiots idle idlib idol idols ieee igen ignite ignition ignor ignorance ignorant
ignore ignored ignores ignoring igor ihren ihrer ikea illegal illegally illicit illinois illness illnesses illuminate
illuminated illuminati illuminating illumination illusion illusions illustrate illustrated illustrates illustrating
illustration illustrations illustrious image imagery images imagin imaginary imagination imaginative imagine imagined
imaging imagining imam imitation imma immature immedi immediate immediately immense immensely immer immersion
immersive immigrant immigrants immigration imminent immortal immune immunity impact impacted impactful impacting
impacts impaired impairment impat impeachment imped impending imper imperative imperfect imperial imperialism implant
implants implement implementation implemented implementing implications implicit implied implies imply import
importance important importante importantly imported imports impose imposed imposing impossible impress impressed
impression impressions impressive imprint imprison imprisoned imprisonment impro improv improve improved improvement
improvements improves improving improvised impulse imran inability inaccurate inaction inactive inadequate inan
inappropriate inaug inaugural inauguration inbox incap incarcerated incarceration incense incent incentive incentives
inception inch inches incidence incident incidents incl inclined inclu includ include included includes including
inclusion inclusive income incoming incompetent incomplete incon incons inconvenience incor incorpor incorporate
incorporated incorporating incorrect incre increase increased increases increasing increasingly incred incredible
incredibly increment incumbent indeed indefinitely indent independ independence independent independently index india
indian indiana indianapolis indians indic indicate indicated indicates indicating indication indicator indicators
indices indicted indictment indie indies indigenous indigo indirect individ individual individually individuals indo
indones indonesia indonesian indoor indoors induced induction indul indulge indust industrial industries industry indy
inequ inequalities inequality inevitable inexpensive infamous infant infantry infants infect infected infection
infections infectious infer inferior inferno infertility infield infinite infinity inflammation inflammatory inflation
inflicted influ influence influenced influencer influencers influences influencing influential influenza info
infographic inform informal information informative informed informing informs infra infrared infrastructure
infringement infused infusion ingen ingram ingred ingredient ingredients inhab inhabit inhabitants inher inherent
inherit inheritance inherited inhib init initi initial initially initials initiated initiation initiative initiatives
inject injection injured injuries injury injustice inland inlet inline inmate inmates inner inning innings innoc
innocence innocent innov innovate innovation innovations innovative input inputs inquiries inquiry insane insanely
insanity inscribed inscription insect insects insecure insecurity insert inserted inside insider insiders insight
insightful insights insist insisted insists insomnia inspect inspecting inspection inspections inspector inspir
inspiration inspirational inspire inspired inspires inspiring inst instability instagram install installation
installations installed installing installment installs instance instances instant instantly instead instinct
institute institutes institution institutional institutions instr instruct instruction instructional instructions
instructor instructors instrument instrumental instruments insulated insulation insulin insult insulting insults
insurance insured insurers intact intake inte integer integr integral integrate integrated integrating integration
integrity intel intellect intellectual intellig intelligence intelligent intend intended intens intense intensity
intensive intent intention intentional intentionally intentions inter interact interacting interaction interactions
interactive interception interceptions interchange interdisciplinary interest interested interesting interests
interface interference interim interior intermediate intern internacional internal internally internation
international internationally internet interns internship internships interpret interpretation interpreted
interpreting interrog interrupt interrupted intersection interstate interstellar interval intervals interven
intervention interventions interview interviewed interviewing interviews intestinal intim intimacy intimate intimid
intimidating intimidation into intolerance intricate intrigue intrigued intriguing intro introdu introduce introduced
introduces introducing introduction introductory intuition intuitive invade invaded invaders invading invalid
invaluable invasion invasive invent invented invention inventions inventor inventory inverse inverted invest invested
investig investigate investigated investigates investigating investigation investigations investigative investigator
investigators investing investment investments investor investors invests invincible invisible invitation invitations
invite invited invites inviting invoke invol involve involved involvement involves involving ions iowa ipad ipads
iphone iphones ipod iran iranian iraq iraqi ireland irene iris irish irma iron ironic ironically irony irrational
irregular irrelevant irresistible irresponsible irrigation irrit irvine irving irwin isaac isabel isaiah isil isis
islam islamabad islamic islamist island islanders islands isle isles isolated isolation israel israeli israelis issa
issue issued issues issuing istanbul iste ister ital italia italian italiano italians italy itch itchy item items iter
iterate iteration itself itunes ivan ivanka ivory izzy jace jack jacket jackets jackie jackson jacksonville jacob
jacobs jacques jade jaguar jaguars jahre jahren jail jailed jails jaime jakarta jake jama jamaica jamais jamal james
jamie jammed jams jana jane janeiro janet jang january japan japanese jared jarrett jars jarvis jasmine jason jasper
java javascript javier jaws jays jazeera jazz jealous jealousy jean jeanne jeans jedi jedoch jeep jeff jefferson
jeffrey jelly jenkins jenn jenna jenner jennifer jennings jenny jensen jeong jeopardy jeremiah jeremy jericho jerk
jerome jerry jersey jerseys jerusalem jess jesse jessica jessie jesuit jesus jets jewel jewelry jewels jewish jews
jian jiang jihad jill jimin jimmy jing jingle jinping joan joanna jobs joel joey johann johannes john johnny johns
johnson johnston join joined joining joins joint jointly joints joke joker jokes joking jolly jonah jonas jonathan
jones jong jordan jorge jose joseph josh joshua josé jour journal journalism journalist journalists journals journey
journeys jours joyce joyful juan judah judaism judas judd judge judged judgement judges judging judgment judicial
judiciary judith judy juice juices juicy julia julian julie juliet julio julius july jump jumped jumper jumping jumps
junction june jung jungkook jungle junior junk juno junto jupiter jurassic juris jury jusqu just justice justices
justified justify justin juvenile juventus kabul kaepernick kahn kaine kaiser kale kali kami kamp kana kane kang kans
kansas kant kanye kaplan kappa kara karachi karaoke karate kardashian kare karen karin karl karma kart kash kashmir
kasich kate kath katherine kathleen kathryn kathy katie katrina kats katy katz kaufman kavanaugh kayak kayla
kazakhstan keane keen keep keeper keeping keeps keine keith kejriwal kell keller kelley kelly kelsey kelvin kemp
kendall kendrick kennedy kenneth kenny kens kent kentucky kenya kenyan kept kerala kern kernel kerr kerry kers ketchup
keto kettle kevin keyboard keyboards keynes keynote keys keystone keyword keywords khalid khan kick kicked kicker
kicking kickoff kicks kickstarter kidd kidding kidnap kidnapped kidnapping kidney kids kier kiev kill killed killer
killers killing killings kills kilomet kilometers kilometres kimberly kimchi kimmel kind kinda kinder kindergarten
kindle kindly kindness kinds kinetic king kingdom kingdoms kings kingston kins kira kirby kirk kirsty kiss kissed
kisses kissing kita kitchen kitchens kite kits kitten kittens kitty klan klass klaus klein klopp knapp knee knees knew
knicks knife knight knights knit knitting knives knob knobs knock knocked knocking knockout knocks knot knots know
knowing knowledge knowledgeable known knows knox kobe koch kombat kommun kong konnte kook korea korean kosher kosovo
kraft kraken kramer kremlin kris krishna krist kristen kristin które który kuala kubernetes kubrick kultur kumar kung
kunst kurdish kurdistan kurds kuro kurt kush kushner kuwait kwang kyle kylie kyoto kyung können label labeled labeling
labelled labels labor laboratories laboratory labour labrador labs labyrinth lace laced lack lacking lacks ladder
laden ladies lady lafayette lage lagi laid lain lair lake lakers lakes lakh lama lamar lamb lambda lambert lame lamp
lamps lana lancaster lance land landed landes landfall landfill landing landlord landlords landmark landmarks lands
landscape landscapes landslide lane lanes lang lange language languages lanka lansing lantern laos lapd laps lapse
laptop laptops lara large largely larger largest largo larry lars larson larvae laser lasers lash lashes lass last
lasted lasting lasts lata late lately later lateral latest latex latin latino latinos latitude latte latter lattice
latvia lauderdale laugh laughed laughing laughs laughter launch launched launcher launches launching laund laundering
laundry laura laureate laurel lauren laurent laurie lava lavender lavish lavor lawful lawmaker lawmakers lawn lawrence
laws lawson lawsuit lawsuits lawyer lawyers layer layered layers laying layoffs layout lays lazarus lazy lead leader
leaders leadership leading leads leaf leaflets leafs league leagues leah leak leaked leaking leaks lean leaned leaning
leans leap leaps lear learn learned learner learners learning learns learnt lease leased leash leasing least leather
leave leaves leaving lebanese lebanon leben lebens lebron leche lect lecture lecturer lectures ledge ledger leds leeds
left leftist leftover leftovers legacy legal legalization legalize legally legend legendary legends legg leggings
legion legisl legislation legislative legislators legislature legit legitimate lego legs leia leica leicester leigh
leisure lemon lemonade lemons lena lend lender lenders lending length lengths lengthy lenin lennon leno lenovo lens
lenses lent leon leonard leonardo leone leopard lesbian lesbians leslie less lesser lesson lessons lest lester leth
lethal lets lett letter letters letting lettuce leukemia leur leurs level leveled levels leven lever leverage
leveraging levi leviathan levin levine levy lewd lewis lexington lgbt lgbtq liability liaison liam liar liber liberal
liberalism liberals liberated liberation liberia libert libertarian liberties liberty librarian librarians libraries
library libre libro libya libyan licence license licensed licenses licensing lich lick licking liebe lied liegt lien
lies lieu lieutenant life lifecycle lifelong lifespan lifestyle lifestyles lifetime lift lifted lifting lifts liga
ligger light lighter lighthouse lighting lightly lightning lights lightweight ligne like liked likelihood likely likes
likewise liking lilly lily lima limb limbo limbs lime limestone limit limitation limitations limited limiting
limitless limits lincoln linda lindo lindsay lindsey line linear linebacker lined lineman linen liner lines lineup
ling linger lingering lingu linguistic lining link linked linkedin linking links linux lion lionel lions lips lipstick
liquid liquidity liquor lisa lisbon list lista listed listen listened listener listeners listening listens listing
listings lists lite liter literacy literal literally literary literature lithium lithuania litigation litres litt
litter little live lived livelihood lively liver liverpool lives livestock livestream living livingston lizard llama
lloyd load loaded loader loading loads loaf loan loans lobby lobbying lobe lobster local localized locally locals
locate located location locations loch lock lockdown locke locked locker lockheed locking locks lodge loft logan
logged logger logging logic logical logically login logistics logo logos logs loin lois loki london lone loneliness
lonely long longer longest longevity longing longitud longtime look looked lookin looking lookout looks looming looms
loop loops loos loose loot lopez lord lords lore loren lorenzo lori lose loser losers loses losing loss losses lost
lotion lots lotta lottery lotus loud louder loudly louie louis louise louisiana louisville lounge love lovecraft loved
lovely lover lovers loves loving lowe lowell lower lowered lowering lowers lowest lowry lows loyal loyalty luca lucas
lucia lucid lucifer luck luckily lucky lucrative lucy ludwig luego luffy lugar luggage luigi luis luke lulu lumber
lumia lump lumpur luna lunar lunch lund lung lungs lure lurking lush lust luther lutheran luxembourg luxurious luxury
lydia lyft lying lyme lynch lyndon lynn lyon lyons lyric lyrics maar macarthur macbook macdonald mace macedonia mach
machine machinery machines macht mack macos macro macron macy madagascar madam madame madden made madison madness
madonna madre madrid maduro mafia magaz magazine magazines mage mages maggie magic magical magician magnesium magnet
magnetic magnets magnific magnificent magnitude magnum magnus maharashtra maher mahmoud maid maiden mail mailbox
mailed mailing main maine mainland mainly mains mainstream maint maintain maintained maintaining maintains maintenance
mais maison maize majestic majesty major majority majors make maker makers makes makeshift makeup making mala malaria
malays malaysia malaysian malcolm male males mali malicious malik mall malls malnutrition malone malt malta malware
mama mammal mammals mammoth mana manafort manage managed management manager managerial managers manages managing
manchester mand mandarin mandate mandatory mandela mandy mane manera mang manga manger mango manhattan mania maniac
manic manif manifest manifestation manifesto manifold manila manip manipulation manitoba mankind mann manned manner
manners manning manny mano manor mans mansion manslaughter manson mant mantle mantra manual manually manuel manufact
manufacture manufactured manufacturer manufacturers manufacturing manure manus manuscript manuscripts many manziel
maori maple mapped mapping maps mara marathon marble marc marca marcel march marche marched marches marching marco
marcos marcus mare marg margaret margin marginal margins mari maria marian marie marijuana marilyn marin marina marine
mariners marines marino mario marion maritime mark marked marker markers market marketers marketing marketplace
markets marking markings marks markus marlins marquee marriage marriages married marriott marrow marry marrying mars
marsh marshal marshall marshmallow mart martha martial martian martin martinez marty martyr marvel marvelous marvin
marx marxist mary maryland maría masa masala mascara mascot mascul masculine masculinity mash mashed mask masked
masking masks mason masonic masquerade mass massachusetts massacre massage masses massive massively mast master
mastered mastering mastermind masterpiece masters mastery mata match matched matches matching matchup matchups mate
mater material materials maternal maternity mates math mathemat mathematical mathematician mathematics maths matin
mating matrices matrix mats matt matte matter matters matthew matthews mattress mature maturity maurice mavericks
maxim maximal maximize maximum maxwell maya maybe mayer mayhem mayo mayor mayoral mayors mayweather mazda maze mañana
mbps mccabe mccain mccann mccarthy mccartney mccoy mcdonald mcdonnell mcgee mcgill mcgregor mckay mckenna mckenzie
mclaren mcmahon mcmaster mead meadow meadows meal meals mean meaning meaningful meaningless meanings means meant
meantime meanwhile measles measurable measure measured measurement measurements measures measuring meat meatballs
meats mecca mech mechan mechanic mechanical mechanics mechanism mechanisms medal medals media median mediation medic
medicaid medical medicare medication medications medicinal medicine medicines medieval medina medio mediocre meditate
meditation mediterranean medium meer meet meeting meetings meets mega megan meghan meier meille mein mejor melancholy
melania melanie melbourne melee melissa mell mellon melod melodies melody melon melt meltdown melted melting melts
melvin member members membership membr membrane meme memes memo memoir memor memorable memorial memories memory
memphis menace mend meng menos mens menschen menstrual ment mental mentality mentally mente mention mentioned
mentioning mentions mentor mentoring mentors mentorship mentre menu menus meow merc mercado mercedes mercer merch
merchandise merchant merchants merci mercury mercy mere meredith merely merge merged merger merging meridian mering
meringue merit merkel merlin mermaid merrill merry mesa mesh mess message messages messaging messed messenger messi
messiah messing messy mest meta metabolic metabolism metadata metal metall metallic metals metaphor meteor meter
meters meth methane method methodist methodology methods metre metres metric metrics metro metroid metropolitan mets
mett mexican mexicans mexico meyer miami mica mice mich michael michaels michel michele michelle michigan mick mickey
micro microbes microbial microbiome microphone microscope microsoft microwave mics midday middle midfield midfielder
midi midlands midnight mids midst midterm midway midwest miejsc miejsce mientras mier mies might mighty migraine
migrant migrants migrate migrating migration miguel mike mikey mikhail miko milan mild mildly mile mileage miles
milestone milestones miliband milit militant militants militar military militia milk milky mill millennial millennials
millennium miller million millionaire millionaires millions mills milo milton milwaukee mimi mimic mina mind minded
mindful mindfulness minds mindset mine minecraft mined miner mineral minerals miners mines ming minh mini miniature
minim minimal minimalist minimize minimum mining minion minions minist minister ministerial ministers ministries
ministry minneapolis minnesota minnie minor minorities minority minors mins mint minus minut minute minutes mira
miracle miracles miraculous mirage miranda mire mirror mirrors mischief misconceptions misconduct mise miser miserable
misery mish misleading mism mismo misogyny miss missed misses missile missiles missing mission missionaries missionary
missions mississippi missouri mist mistake mistaken mistakenly mistakes mister mistress misty misunder misunderstood
misuse mitch mitchell mite mith mitigate mitigation mits mitt mittel mixed mixer mixes mixing mixture mmmm mobil
mobile mobility mobilization mock mocked mocking modal mode model modeled modeling modelling models moder moderate
moderator modern modernization modes modest modi modification modifications modified modify modo mods modular module
modules mogul mohamed mohammad mohammed moines moins moist moisture mold mole molecular molecule molecules molly
molten molto moment momento moments momentum mommy momo moms mona monaco monarch monarchy monaster monastery mond
monday mondays monde mondo monet monetary money mong mongolia monica monitor monitored monitoring monitors monk monkey
monkeys monks mono monopoly monroe mons monsanto monsieur monster monsters mont montage montana monte montgomery month
monthly months montreal monument monumental monuments mood moody moon moonlight moons moor moore moose moot moral
morale morales morality morally morals moran more moreno moreover morgan morgen mori mormon morning mornings moroccan
morocco morph morris morrison morrow morse mort mortal mortality mortar morte mortgage mortgages morton morty mosa
mosaic moscow moses mosque mosques mosquito mosquitoes moss most mostly mosul motel moth mother mothers motif motion
motiv motivate motivated motivates motivating motivation motivational motive moto motor motorcycle motorcycles
motorists motorola motors motorsport motto mould mound mount mountain mountains mounted mounting mounts mour mourinho
mourn mourning mous mouse mouth mouths move moved movement movements mover moves movie movies moving mozart mozzarella
msnbc mubarak much mucha muchas mucho muddy mueller muffin muhammad mull muller multi multicultural multimedia
multinational multip multiplayer multiple mumbai mummy mund mundial mundo munich municip municipal municipality mural
murder murdered murderer murderers murdering murders murdoch murphy murray muscle muscles muscular muse museum museums
mushroom mushrooms music musical musician musicians musik musique musk muslim muslims must mustache mustafa mustang
mustard muster mutant mutation mutations mute muted mutual myanmar myers myself myster mysteries mysterious mystery
mystic mystical myth mythical mythology myths méxico música naacp nach nacht nacional nada nadu nafta nail nailed
nails naive naked name named namely namen names namesake naming nana nancy nano naomi naples napole napoleon narendra
narrated narrative narratives narrator narrow narrowly naruto nasa nasal nascar nash nashville nasty natalie natasha
nate nath nathan nathaniel nation national nationale nationalism nationalist nationality nationally nationals nations
nationwide native natives nato natur natural naturally nature naught naughty navajo naval navig navigate navigating
navigation navy nazi nazis ncaa neal near nearby nearest nearing nearly neat nebraska nebula neces necess necessarily
necessary necessities necessity neck necklace necks nectar neder nederland need needed needing needle needles needless
needs needy negative negatively negativity neglect neglected negligence negoti negotiate negotiating negotiation
negotiations negro neigh neighb neighbor neighborhood neighborhoods neighboring neighbors neighbour neighbourhood
neighbours neil neither nell nella nelle nelson nemesis neon nepal nephew neptune nerd nerds nered nero nerve nerves
nervous ness nest nesting nests netanyahu netflix nether netherlands nets nett network networking networks neue neuen
neur neural neuro neurological neurons neuroscience neutr neutral neutrality neutron nevada never nevertheless neville
newark newborn newcastle newcomer newcomers newer newest newfoundland newly newman newport news newsletter newsp
newspaper newspapers newt newton newtown next nexus ngos nguyen niagara nicaragua nice nicely nicer nicest niche
nicholas nichols nicholson nicht nick nickel nicki nickname nicknamed nico nicol nicola nicolas nicole nicotine niece
nielsen nies nifty nigel niger nigeria nigerian night nightclub nightly nightmare nightmares nights nighttime nike
nikki nikola nikon nile nina nine ninete ninety ning ninja nintendo ninth nipple nipples nirvana nish niss nissan
nitrogen niveau nixon noaa noah nobel noble nobody noch noche node nodes noel noir noise noises noisy nokia nolan
nombre nominate nominated nominating nomination nominations nominee nominees none nonetheless nonprofit nonprofits
nonsense nont noodle noodles noon nope nora nord nordic norfolk norm normal normalized normally norman normandy norms
norris norse norte north northeast northeastern northern northwest northwestern norton norway norweg norwegian norwich
nose noses nostalgia nostalgic notable notably notamment notation notch note notebook notebooks noted notes nothin
nothing notice noticeable noticed notices noticing notification notifications notified notify noting notion notorious
notre nottingham noun nous nouve nouveau nouvelle nova novel novelist novels novelty november novice novo nowadays
nowhere nucle nuclear nude nuestra nuestro nueva nuevo nuggets nuit null numb number numbered numbers numer numerical
numero numerous nunes nuns nurse nursery nurses nursing nurture nurturing nutrient nutrients nutrition nutritional
nutritious nuts nutshell nvidia nylon nypd nécess número oakland oaks oath oatmeal oats obama obamacare obedience
obese obesity obey object objective objectives objects objet oblig obligation obligations obligatory oblivion obscure
observ observation observations observatory observe observed observer observers observing obsessed obsession obsolete
obstacle obstacles obstruction obtain obtained obtaining obten obvious obviously occas occasion occasional
occasionally occasions occult occup occupation occupational occupied occupy occur occurred occurrence occurring occurs
ocean oceans october octopus oculus oddly odds odin odor odyssey oecd offence offences offended offender offenders
offense offensive offer offered offering offerings offers offic office officer officers offices official officially
officials offline offs offseason offset offshore offspring oficial often ohhh ohio oilers oils oily okay okinawa
oklahoma olaf olan older oldest olds oled olga olive oliver olives olivia olivier olla ollie olsen olson olymp olympia
olympic olympics olympus omaha oman omar omega ominous omni onboard once onda onde onder oneplus ones oneself ongoing
onion onions online only onset onstage ontario onto onward onwards oooh oops opacity opec open opened opener opening
openings openly opens oper opera operate operated operates operating operation operational operations operative
operator operators opinion opinions opioid opioids oppon opponent opponents opportun opportunities opportunity oppos
oppose opposed opposes opposing opposite opposition oppressed oppression oprah opted optic optical optics optim
optimal optimism optimistic optimization optimize optimized optimizing optimum optimus option optional options oracle
oral orange oranges orbit orbital orchestra orchestral ordained orden order ordered ordering orderly orders ordin
ordinance ordinary oregon oreo organ organic organis organisation organisations organise organised organisers
organising organisms organiz organization organizational organizations organize organized organizer organizers
organizing organs orient oriental orientation oriented orig origin original originally originals originated origins
orioles orion orlando orleans ornament ornaments orphan orphans orth orthodox ortiz orwell osaka osborne oscar oscars
oscill oslo osman oswald other others otherwise otras otros ottawa otto ottoman ouch ought ounce ounces ours ourselves
outage outbreak outcome outcomes outdated outdoor outdoors outer outfield outfit outfits outgoing outing outlaw outlet
outlets outline outlined outlines outlining outlook outpatient outpost output outputs outrage outraged outrageous
outreach outright outs outside outsider outsiders outskirts outsourcing outstanding outta oval ovarian oven over
overall overboard overcame overcome overcoming overdose overdue overflow overflowing overhaul overhead overl overlap
overlay overload overlook overlooked overlooking overly overnight override overs overse overseas oversight oversized
overtime overturned overview overwatch overweight overwhel overwhelmed overwhelming overwhelmingly owed owen owens
owes owing owned owner owners ownership owning owns oxford oxide oxygen oyster oysters ozone pablo pace paced pacers
pacific pacing pack package packaged packages packaging packed packers packet packets packing packs pact padded
padding paddle paddock padre padres pads pagan page pageant pages paid paige pain painful pains paint painted painter
painters painting paintings paints pair paired pairing pairs pajamas pakistan pakistani palace palate pale paleo
palest palestine palestinian palestinians palette palin palm palmer palms palo pals pamela panama panasonic pancake
pancakes panda pandemic pandora pane panel panelists panels pang pani panic pans pant panther panthers panties pantry
pants panzer papa paper paperback papers paperwork paprika papua para parachute parad parade paradigm paradise paradox
paragraph parallel parallels paralysis param paramedics parameter parameters paramount paranoid paranormal paras
parasite parasites parc parcel parcels pard pardon parent parental parenthood parenting parents parfait paris parish
parity park parked parker parking parkinson parks parkway parl parliament parliamentary parody parole parr parrot
parse parsley parsons part parte parti partial partially partic particip participant participants participate
participated participates participating participation particle particles particul particular particularly partido
partie parties parting partir partisan partition partly partner partnered partnering partners partnership partnerships
parts party partying pasadena pascal paso pass passage passages passed passenger passengers passer passes passing
passion passionate passionately passions passive passover passport passports password passwords past pasta paste
pastel pastor pastoral pastors pastry pasture patch patches patel patent patented patents path pathetic pathfinder
pathology paths pathway pathways patience patient patiently patients patio patreon patri patriarch patriarchy patricia
patrick patriot patriotic patriotism patriots patrol patrolling patrols patron patrons pats pattern patterns patterson
patton patty paul paula paulo pause paused pave paved pavel pavement pavilion paving pawn paws paycheck payday payer
paying payload payment payments payne paypal payroll pays payton peace peaceful peacefully peach peak peaked peaks
peanut peanuts pear pearce pearl pearls pearson peas peasant peasants pebble peck peculiar pedal pedals pedest
pedestrian pedestrians pediatric pedro peek peel peeled peeling peer peers pegasus peggy pele pelicans pell pellets
pelo pelosi pelvic película pena penal penalties penalty pence pencil pencils pendant pending peng penguin penguins
peninsula penis penn penned pennsylvania penny pens pension pensions pent pentagon pentru people peoples pepe pepper
peppers pepsi peque perceived percent percentage perception perceptions perch perched percussion percy pere perennial
perez perf perfect perfection perfectly perform performance performances performed performer performers performing
performs perfume perhaps peril perimeter period periodic periods peripher peripheral perk perkins perks perm perman
permanent permanently permet permission permissions permit permits permitted pero perpet perpetual perry pers
persecution perseverance persian persist persistence persistent person persona personal personalities personality
personalized personally personas personen personnel persons perspective perspectives persu pert perth perturb peru
pesky pesos pest pesticide pesticides pests petals pete peter peters petersburg petersen peterson petit petite
petition petitions petra petrol petroleum pets petty peyton phantom pharaoh pharm pharma pharmaceutical pharmacy phase
phases phelps phenomen phenomena phenomenal phenomenon phew phil philadelphia philanthropy philip philipp philippe
philippine philippines philips phill phillies phillip phillips philly philos philosoph philosopher philosophical
philosophy phoenix phon phone phones phony photo photograph photographed photographer photographers photographic
photographs photography photos photoshop phrase phrases phys physical physically physician physicians physicist
physics physiology physique pian piano picard picasso pick picked picking pickle pickled pickles picks pickup pickups
picnic pics pict picture pictured pictures piece pieces pied pier pierce pierced piercing pierre pierws pies pigeon
pigeons piggy pigment pigs pikachu pike pile piled piles pilgrim pilgrimage pilgrims piling pill pillar pillars pillow
pillows pills pilot pilots pinball pinch pine pineapple ping pink pinky pinnacle pinned pins pint pinterest pione
pioneer pioneering pioneers pious pipe pipeline pipelines piper pipes piping piracy pirate pirates piss pissed pist
pistol piston pistons pitch pitched pitcher pitchers pitches pitching pits pitt pittsburgh pity pivot pivotal pixar
pixel pixels pixie pizza pizzas place placed placement places placing plague plaid plain plains plan plane planes
planet planetary planets plank planned planner planners planning plano plans plant plantation planted planting plants
plaque plasma plaster plastic plastics plata plate plateau plates platform platforms platinum plato platoon platz play
playable playback playbook playboy played player players playful playground playing playlist playoff playoffs plays
playstation plaza plea plead pleas pleasant please pleased pleasing pleasure pleasures pledge pledged pledges plein
plenty ples plex plight plot plots plotting plug plugged plugin plugins plugs plum plumbing plunge plural plus plush
plusieurs pluto plymouth pneumonia poaching población pocket pockets podcast podcasts poder podium pods poem poems
poet poetic poetry poets poignant point pointed pointer pointers pointing pointless points poised poison poisoned
poisoning poisonous poke pokemon poker poking pokémon poland polar polaris polarized pole poles polic police policeman
policemen policies policing policy polio polish polished polishing polit polite political politically politician
politicians politico politics politique polk poll pollen polling polls polluted pollution polly polo poly polymer
polynom polynomial polít política pond ponder ponds pone pong ponies pont pony ponytail pool pools poop poor poorest
poorly popcorn pope popped popping poppy pops popul popula popular popularity populated population populations
populism populist popup porch pore pork porque porridge porsche port porta portable portal porte ported porter
portfolio portion portions portland portrait portraits portray portrayal portrayed ports portsmouth portugal
portuguese pose posed poser poses posing posit position positioned positioning positions positive positively
positivity poss possess possessed possession possessions possibilities possibility possible possibly post postage
postal posted poster posterior posters posting postponed posts postseason posture potassium potato potatoes potent
potential potentially potion pots potter pottery pouch poultry pound pounding pounds pour poured pouring poverty
powder powell power powered powerful powerhouse powering powerpoint powers pract practical practically practice
practiced practices practicing practise practition practitioner practitioners pradesh prague prairie praise praised
praises praising prank pratt prawn pray prayed prayer prayers praying preach preacher preaching precautions preced
precinct precious precip precipitation precise precisely precision predator predators predict predictable predicted
predicting prediction predictions predictive predicts predomin pree prefer preference preferences preferred prefers
prefix pregn pregnancy pregnant prehistoric prejud prejudice preliminary prelude prem premature premi premier premiere
premiered premiers premiership premise premises premium première prend prep prepaid prepar preparation preparations
prepare prepared preparedness prepares preparing pres presbyterian preschool prescott prescribed prescription
preseason presence present presentation presentations presented presenter presenters presenting presents preserv
preservation preserve preserved preserves preserving presid presidency president presidente presidential presidents
presiding press pressed presses pressing pressure pressures prest prestige prestigious preston presum presumably
pretend pretending prettier pretty prevail preval prevalence prevalent prevent prevented preventing prevention
preventive prevents preview previews previous previously prey price priced priceless prices pricing prick pride priest
priests prima primal primaries primarily primary prime primed primer primera primitive primo prince princes princess
princeton princip principal principals principle principles print printed printer printers printing prints prior
priorities prioritize priority prise prism prison prisoner prisoners prisons pristine privacy private privately
privile privilege privileged prix prize prized prizes proactive prob probability probable probably probation probe
probes problem problematic problems proced procedural procedure procedures proceed proceedings proceeds proces process
processed processes processing procession processor processors proclaimed proclamation procurement prod produ produce
produced producer producers produces producing product production productions productive productivity products prof
profes profess profession professional professionalism professionally professionals professor professors profile
profiles profiling profit profitable profits profound prog program programa programme programmer programmes
programming programs progress progressing progression progressive progressives prohib prohibition project projected
projection projections projector projects projet prolific prolong prolonged prom prominent promise promised promises
promising promo promot promote promoted promoter promotes promoting promotion promotional promotions prompt prompted
prompts prone pronounce pronounced pronto proof proofs prop propag propaganda propel proper properly properties
property prophecy prophet prophetic prophets proport proportion proportions propos proposal proposals propose proposed
proposes proposing proposition propri propriet props propulsion pros prose prosecut prosecution prosecutor prosecutors
prospect prospective prospects prosper prosperity prosperous prost prostate protagon protagonist prote protect
protected protecting protection protections protective protector protects protein proteins protest protestant
protested protester protesters protesting protestors protests proto protocol protocols proton prototype proud proudly
prov prove proved proven proverb proves provide provided providence provider providers provides providing provin
province provinces provincial proving provision provisional provisions provoc provocative provoking provost proxim
proximity proxy pruitt pryor przed przez présent président psalm pseudo psych psychedelic psychiat psychiatric
psychiatry psychic psycho psychological psychologist psychology psychotic ptsd puberty pubg publi public publication
publications publicity publicly publish published publisher publishers publishes publishing pubs puck pudding pueblo
puede pueden puerto puff pulitzer pull pulled pulling pulls pulmonary pulp pulse pulses pump pumped pumping pumpkin
pumpkins pumps punch punched punches punching punct punish punished punishment punjab punk punt punto pupil pupils
puppet puppies puppy purch purchase purchased purchases purchasing purdue pure puree purely purge purity purple
purpose purposes purse pursue pursuing pursuit push pushed pushes pushing putin puts putting puzzle puzzles pyramid
python période públic qaeda qatar qing quad quaint quake qual qualcomm qualification qualifications qualified
qualifier qualifiers qualifies qualify qualifying qualitative qualities quality quan quand quando quant quantitative
quantities quantity quantum quarry quart quarter quarterback quarterly quarters quartz quasi quatre quebec queen
queens queensland queer quel quella quelques quentin quer queries query ques quest questa question questionable
questioned questioning questions questo quests queue queues quick quicker quickest quickly quien quiere quiero quiet
quietly quilt quin quincy quinn quirky quit quite quitting quiz quoi quot quota quotation quote quoted quotes quoting
quran rabbi rabbit rabbits race raced racer races rach rachel racial racially racing racism racist racists rack racket
racks radar radial radiant radiation radiator radical radicals radio radioactive radios radish radius rafael raft rage
raging ragnarok rahman rahul raid raided raider raiders raids rail railroad rails railway railways rain rainbow rained
rainfall rainforest raining rains rainy raise raised raises raising raison rake raleigh rallies rally rallying ralph
rama ramadan ramen ramirez ramos ramp rampage rampant ramps rams ramsay ramsey ranch rand randall randolph random
randomly randy rang range ranger rangers ranges ranging rank ranked ranking rankings ranks rans ransom ransomware rant
rape raped raphael rapid rapidly rapids raping rapist rapper rappers rapping rapport raptors raqqa rare rarely rarity
rash raspberry ratchet rate rated rates rath rather rating ratings ratio ration rational rats ratt rave raven ravens
ravi raymond rays razer razor rcmp reach reached reaches reaching react reacted reacting reaction reactions reactive
reactor reacts read reader readers readily readiness reading readings reads ready reagan real realise realised realism
realistic realities reality realiz realization realize realized realizes realizing really realm realms reap reaper
rear reason reasonable reasonably reasoning reasons reass rebate rebecca rebel rebell rebellion rebels rebirth reboot
reborn rebound rebounds rebuild rebuilding rebuilt recall recalled recalling recalls recap receipt receipts receive
received receiver receivers receives receiving recent recently reception receptions receptor recess recession recharge
recher recib recip recipe recipes recipient recipients recite reckless reckon reclaim reclaimed reco recogn recognise
recognised recognition recognizable recognize recognized recognizes recognizing recomm recommend recommendation
recommendations recommended recommending recommends recon reconciliation reconstruction record recorded recorder
recording recordings records recover recovered recovering recovers recovery recreate recreation recreational recru
recruit recruited recruiting recruitment recruits rectangle rectangular recuper recur recurring recurs recycle
recycled recycling redd reddit redeem redemption redesign redesigned redevelopment redirect redmond redo reds redskins
reduce reduced reduces reducing reduction reductions redux reed reef reefs reel reese reeves refer referee referees
reference references referendum referral referred referring refers refill refined refinery refining reflect reflected
reflecting reflection reflections reflective reflects reflex reform reformed reforms refres refresh refreshed
refreshing refriger refrigerator refuge refugee refugees refund refusal refuse refused refuses refusing regain regard
regarded regarding regardless regards regener regeneration regent reggie regime regiment regina region regional
regions register registered registering registers registration registrations registry regression regret regrets regul
regular regularly regulate regulated regulating regulation regulations regulator regulators regulatory rehab
rehabilitation rehearsal reich reid reign reigning reilly rein reindeer reinforce reinforced reinvent reject rejected
rejection rejects rejoice relatable relate related relates relating relation relations relationship relationships
relativ relative relatively relatives relax relaxation relaxed relaxing relay release released releases releasing
relegated relegation relentless relev relevance relevant reliability reliable reliance relic relics relie relief
relies relieve relieved relig religion religions religious reloaded relocated relocation reluct reluctant rely relying
remain remainder remained remaining remains remake remark remarkable remarkably remarks remastered rematch remedies
remedy remem remember remembered remembering remembers remembrance remind reminded reminder reminders reminding
reminds reminiscent remix remnants remo remot remote remotely removable removal remove removed removes removing remy
rena renaissance renal renamed renault rend render rendered rendering renders rendition renee renew renewable
renewables renewal renewed reno renov renovated renovation renovations renowned rent rental rentals rented renting
rents reopen reopened reopening repair repaired repairing repairs repeal repeat repeated repeatedly repeating repeats
repet replace replaced replacement replaces replacing replay replica replied replies reply report reported reportedly
reporter reporters reporting reports repository represent representation representations representative
representatives represented representing represents reprodu reproduce reproduction reproductive représ représent reps
reptiles republic republican republicans reputation república request requested requesting requests require required
requirement requirements requires requiring rescue rescued rescuing research researched researcher researchers
researching resemblance resemble resembles resent reserv reservation reservations reserve reserved reserves reservoir
reset resh resid residence residences residency resident residential residents resign resignation resigned resilience
resilient resin resist resistance resistant resisting resolution resolutions resolve resolved reson resonance resort
resorts resource resources respect respected respectful respecting respective respectively respects respiratory
respond responded respondents responders responding responds respons response responses responsibilities
responsibility responsible responsibly responsive ress rest restart restaur restaurant restaurants reste rested
resting restless resto restoration restore restored restoring restrict restricted restriction restrictions restroom
restructuring rests result resulted resulting results resume resumes resur resurgence resurrection retail retailer
retailers retain retained retaining retains retarded retention rethink retina retire retired retirement retiring
retour retreat retrieve retro retrospective return returned returning returns retweet reunion reunited reusable reuse
reuters revamped reveal revealed revealing reveals revel revelation revelations reven revenge revenue revenues rever
reverend revers reversal reverse reversed reversible review reviewed reviewer reviewers reviewing reviews revise
revised revision revisit revival revive revived revol revolt revolution revolutionary revolver revolving reward
rewarded rewarding rewards rewind rewrite reyes reynolds rhetoric rhino rhode rhodes rhyme rhymes rhythm rhythmic
rhythms ribbon ribs rica rican ricardo rice rich richard richards richardson richer riches richest richie richmond
rick ricky rico ridden ride rider riders rides ridge ridic ridiculous ridiculously riding ridley rien ries riff rifle
rifles rift rigged rigging right righteous righteousness rightful rightly rights rigid rigorous rigs riley ring
ringing rings rink rinse riot riots ripe ripped ripping ripple rise risen rises rising risk risking risks risky rita
rite rites ritual rituals rival rivalry rivals rive river rivera rivers riverside riyadh road roadmap roads roadside
roadway roam roaming roar roaring roast roasted roasting robb robbed robber robbers robbery robbie robbing robbins
robe rober robert roberto roberts robertson robes robi robin robinson robo robot robotic robotics robots robust roche
rochester rock rocked rockefeller rocket rockets rockies rocking rocks rocky rode rodgers rodney rodrigo rodriguez
rods roger rogers rogue rohingya roland role roles rolex roll rolled roller rollers rolling rollins rollout rolls roma
roman romance romania romanian romans romantic rome romeo romero romney romo ronald ronaldo ronnie roof roofs rooftop
rook rookie rookies room roommate roommates rooms rooney roose roosevelt root rooted rooting roots rope ropes rory
rosa rose rosen rosenberg rosenthal roses rosie ross rossi roster rotary rotating rotation roth rothschild rotor
rotten rouge rough roughly rouhani round rounded rounding rounds roundup roup rout route router routes routine
routines routing rove rover rowe rowling rows royal royale royals royalties royalty rubbed rubber rubbing rubbish
rubble rubin rubio ruby rudd rude rudolph rudy ruff rugby rugged ruin ruined ruining ruins rule ruled ruler rulers
rules ruling rumble rumor rumored rumors rumours runaway rundown rune runner runners running runoff runs runtime
runway rupees rupert rupt rural rush rushed rusher rushes rushing russ russell russia russian russians russo rust
rusty rutgers ruth rutherford ruthless rwanda ryan ryder région saas saban sabbath saber sabha sabotage sabres sabrina
sachs sack sacked sacks sacramento sacred sacrific sacrifice sacrificed sacrifices sacrificing saddened saddle sadly
sadness safari safe safeguard safely safer safest safety saga sagan sage sahara sahib said sail sailed sailing sailor
sailors sails saint saints sair sake sakura sala salad salads salah salam salaries salary sale salem sales salesforce
salesman saline sally salman salmon salon salsa salt salted salts salty salud salute salvador salvage salvation sama
samantha same sami sammy samoa sample samples sampling sams samson samsung samuel samurai sana sanchez sanct
sanctioned sanctions sanctuary sand sanders sandra sands sandwich sandwiches sandy sane sanford sang sanitation sanity
sank sano sans sanskrit sant santa santana santiago santo santos sapp sapphire sara sarah sarcastic sash sasha sask
saskatchewan sass sata satan satanic satell satellite satellites satire satisf satisfaction satisfied satisfies
satisfy satisfying satu saturated saturday saturdays saturn sauce sauces saudi saul sauna saunders saur saus sausage
sausages sava savage savannah save saved saves saving savings savior savory savvy sawyer saya sayin saying says scala
scalable scalar scale scaled scales scaling scalp scam scams scan scandal scandals scandinavian scanned scanner
scanning scans scar scarborough scarce scarcity scare scared scares scarf scariest scarlet scarlett scars scary
scatter scattered scattering scenario scenarios scene scenery scenes scenic scent sche sched schedul schedule
scheduled schedules scheduling schema scheme schemes scher schiff schmidt schneider schol scholar scholarly scholars
scholarship scholarships schon school schooling schools schul schultz schumer schwartz schwarzenegger schwe science
sciences scient scientific scientist scientists scientology scion scissors sclerosis scoop scope score scoreboard
scored scorer scores scoring scorpion scot scotch scotia scotland scots scott scottish scout scouting scouts scramble
scrambled scrap scrapped scraps scratch scratched scratches scratching scream screamed screaming screams screen
screened screening screenings screenplay screens screenshot screenshots screw screwdriver screwed screws scrimmage
script scripted scripts scripture scroll scrolling scrolls scrub scrut scrutiny scully sculpt sculpture sculptures
seafood seahawks seal sealed sealing seals seam seamless sean search searched searches searching sears seas season
seasonal seasoned seasoning seasons seat seated seating seats seattle seaweed sebastian second secondary secondo
seconds secre secret secretary secretly secrets sect section sections sector sectors secular secure secured securing
securities security sedan seed seeded seeds seeing seek seeker seekers seeking seeks seem seemed seemingly seems seen
sees sega segment segments segregation segunda segundo sein seine seinem seinen seiner seismic seize seized seizure
seizures selbst seldom select selected selecting selection selections selective selects selena self selfie selfies
selfish sell seller sellers selling sells selon selves semana semester semi semiconductor semifinals seminar seminars
sempre senate senator senators send sending sends senegal senior seniors sens sensation sensational sense senses
sensible sensing sensitive sensitivity sensor sensors sensory sent sentence sentenced sentences sentencing sentiment
sentimental sentiments sentinel seok seoul separ separate separated separately separates separating separation sept
september sequel sequence sequences sequencing sera serbia serbian serge sergeant sergei sergey sergio serial serie
series serious seriously sermon serpent serum serv servant servants serve served server servers serves service
services servicing serving sesame session sessions setback seth sets sett setting settings settle settled settlement
settlements settlers settles settling setup seung seva seven sevent seventeen seventh seventy sever several severe
severely sewage sewer sewing sewn sexism sexist sexual sexuality sexually sexy seymour shack shad shade shaded shades
shading shadow shadows shady shaft shah shake shaken shakes shakespeare shaking shal shale shall shallow sham shaman
shame shameful shameless shaming shampoo shan shane shanghai shank shannon shape shaped shapes shaping shapiro shar
shard share shared shareholder shareholders shares sharia sharif sharing shark sharks sharma sharon sharp sharply
shatter shattered shaun shave shaved shaving shaw shawn shay shea shear shed shedding sheds sheen sheep sheer sheet
sheets sheffield sheikh sheila shelby sheldon shelf shell shelley shelling shells shelter sheltered shelters shelves
shen shenanigans shepard shepherd sher sheridan sheriff sherlock sherman shia shield shields shift shifted shifting
shifts shim shimmer shin shine shines shining shiny ship shipment shipped shipping ships shirley shirt shirts shitty
shiv shiva shock shocked shocking shocks shoe shoes shone shook shoot shooter shooters shooting shootings shootout
shoots shop shopify shoppers shopping shops shore shores short shortage shortages shortcuts shorten shorter shortest
shortly shorts shot shotgun shots should shoulder shoulders shouldn shout shouted shouting shouts shovel show showcase
showcased showcases showcasing showdown showed shower showers showing shown shows showtime shred shredded shri shrimp
shrine shrink shrinking shuffle shun shut shutdown shuts shutter shutting shuttle siberia siberian sibling siblings
sicily sick sickness side sided sideline sidelines sides sidewalk sidewalks sideways sidney siege siempre siendo
sierra sigh sighs sight sighting sightings sights siglo sigma sign signage signal signaling signalling signals
signature signatures signed signific significance significant significantly signing signings signs sigue sikh silence
silenced silent silently silhouette silicon silicone silk sill silly silva silver similar similarities similarly
simmons simon simone simpl simple simpler simplest simplicity simplified simplify simply simpson simpsons sims
simulated simulation simulations simulator simultaneous simultaneously sina sinai since sincere sincerely sinclair
sind sine sing singapore singer singers singh singing single singles sings singular sini sinister sink sinking sinks
sinn sinner sinners sino sins sinus sioux siren siri sirius sist sistema sister sisters sitcom site sites sith sits
sitter sitting situ situated situation situations sixers sixteen sixth sixty size sized sizes sizing siècle skate
skateboard skeletal skeleton skeletons skeptical sketch sketches skies skiing skill skilled skillet skills skin
skincare skinner skinny skins skip skipped skipping skirt skirts skull skulle skulls skyline skype skyrim skywalker
slab slack slain slam slammed slams slang slap slapped slash slate slated slater slaughter slaughtered slav slave
slavery slaves slay slayer slaying sled slee sleek sleep sleeper sleeping sleeps sleepy sleeve sleeves slender slept
slice sliced slices slick slide slider slides slideshow sliding slight slightly slim slime sling slip slipped slippers
slippery slipping slips slit sloan slogan slogans slope slopes sloppy slot slots slovakia slovenia slow slowdown
slowed slower slowing slowly slows slug slump smack small smaller smallest smart smarter smartest smartphone
smartphones smash smashed smashing smear smell smelled smelling smells smile smiled smiles smiling smith smithsonian
smoke smoked smoker smokers smokes smoking smooth smoother smoothie smoothly smug smuggling snack snacks snag snail
snake snakes snap snapchat snapped snapping snaps snapshot snare snatch snatched sneak sneakers sneaking sneaky sniff
snip sniper snippet snippets snow snowball snowden snowy snug snyder soak soaked soaking soap soar soaring sober sobre
soccer sochi social socialism socialist socialists socially societ societal societies society socio sociology sock
socket socks soda sodium sofa sofia soft softer softly software soil soils soir sola solar sold soldier soldiers sole
solely solicitor solid solidarity solids solitaire solitary solitude solo solomon solution solutions solve solved
solves solving somali somalia some somebody someday somehow someone somerset somet somethin something sometime
sometimes somewhat somewhere sommer somos song songs sonia sonic sonny sono sons sont sony soon sooner soort soothing
soph sophia sophie sophistic sophisticated sophomore sora sore soros sorrow sorry sort sorta sorted sorting sorts
sotto sought soul souls sound sounded sounders sounding sounds soundtrack soup sour source sourced sources sourcing
sous sout south southampton southeast southeastern southern southwest southwestern souvenir souvent sovere sovereign
sovereignty soviet sowie soybean soybeans space spacecraft spaces spaceship spacex spacious spaghetti spain spam span
spanish spann spanning spans spar spare spark sparked sparkle sparkling sparks sparrow spartan spartans spatial spawn
speak speaker speakers speaking speaks spear spears spec special specialist specialists specialized specializes
specially specials specialty species specific specifically specification specifications specified specify specimen
specimens specs spect spectacle spectacular spectator spectators spectral spectre spectrum speculation sped speech
speeches speechless speed speeding speeds speedway speedy spell spelled spelling spells spencer spend spending spends
spent sper sperm sphere spheres spice spicer spices spicy spider spiders spiegel spiel spielberg spies spike spiked
spikes spill spilled spilling spills spin spinach spinal spine spinner spinning spins spiral spirit spirited spirits
spiritual spirituality spit spite spitting splash splendid split splits splitting spock spoil spoiled spoiler spoilers
spokane spoke spoken spokes spokesman spokesperson sponge spons sponsor sponsored sponsoring sponsors sponsorship
spont spontaneous spooky spool spoon spoons spor sport sporting sports sporty spot spotify spotlight spots spotted
spotting spouse spraw spray sprayed spraying spread spreading spreads spree spring springer springfield springs
sprinkle sprint sprite sprout sprouts sprung spun spur spurs spying später squad squadron squads square squared
squares squash squat squats sque squeez squeeze squeezed squid squirrel squishy staat staats stab stabbed stabbing
stabil stability stable stack stacked stacking stacks stacy stad stadium stadiums stadt staff staffer staffers
staffing stafford stag stage staged stages stagger staggering staging stain stained stainless stains stair staircase
stairs stake stakeholder stakeholders stakes stal stale stalin stalk stalking stall stalled stalls stamford stamina
stamp stamped stamps stan stance stances stand standalone standard standards standby standing standings standoff
standout stands stanford stanley stanton staple staples star starbucks starch starcraft stare stared stares staring
stark starr starred starring stars starship start started starter starters starting starts startup startups starve
starving stash stat stata state stated statement statements staten states statewide static stating station stationary
stationed stations statist statistical statistics stato stats statt statue statues status stay stayed staying stays
stead steadily steady steak steal stealing steals stealth steam steamed steel steele steelers steep steer steering
stefan steht stein stell stella stellar stem stems sten stencil step steph stephan stephanie stephen stephens
stephenson stepped stepping steps ster stere stereo stereotypes sterling stern steroids stesso steve steven stevens
stevenson stevie stew stewards stewardship stewart stick sticker stickers sticking sticks sticky stiff stigma still
stimulate stimulating stimulation stimulus sting stink stinky stint stir stirring stitch stitched stitches stitching
stock stocked stockholm stocking stocks stoke stoked stol stole stolen stom stomach stomp stone stones stood stool
stop stopped stopping stops stor storage store stored stores stories storing storm stormed storms story storyline
storytelling stos stout stove stra straight straightforward strain strains strait strand stranded strang strange
strangely stranger strangers strap strapped straps stras strat strate strateg strategic strategically strategies
strategist strategy strauss straw strawberries strawberry stray stre streak streaks stream streamed streaming
streamline streams street streetcar streets strength strengthen strengthened strengthening strengthens strengths
stress stressed stresses stressful stressing stret stretch stretched stretches stretching stri strict strictly stride
strides strife strike striker strikers strikes striking string strings strip stripe striped stripes stripped stripping
strips strive striving stro stroke strokes stroll strom strong stronger strongest strongly struck struct structural
structure structured structures strugg struggle struggled struggles struggling strum strut stuart stubborn stuck stud
student students studied studies studio studios study studying stuff stuffed stuffing stuffs stuk stumble stumbled
stump stun stunned stunning stunt stunts stupid stupidity sturdy sturgeon style styled styles styling stylish stylist
suarez subaru subject subjects sublime submar submarine submerged submission submissions submit submitted submitting
subs subscribe subscribed subscriber subscribers subscription subscriptions subsequ subsequent subsequently subset
subsidiary subsidies subsidy subst substance substances substant substantial substantially substitute subtitles subtle
subur suburb suburban suburbs subway succeed succeeded success successes successful successfully succession successive
successor such sucked sucks suction sudan sudden suddenly sued suffer suffered suffering suffers sufficient
sufficiently suffolk sugar suggest suggested suggesting suggestion suggestions suggests suicidal suicide suing suit
suitable suitcase suite suited suites suits suka sulla sullivan sultan summar summary summed summer summers summertime
summit summon sums sund sunday sundays sunderland sunflower sung sunglasses sunk sunlight sunni sunny sunrise suns
sunscreen sunset sunshine super superb superhero superheroes superintendent superior superman supermarket supermarkets
supernatural supers superstar supervised supervision supervisor supervisors supper supplement supplements supplied
supplier suppliers supplies supply supplying support supported supporter supporters supporting supportive supports
suppose supposed supposedly suppress suppression supra supremacist supremacy supreme sure surely surf surface surfaces
surfing surge surgeon surgeons surgeries surgery surgical surpass surpassed surplus surpr surprise surprised surprises
surprising surprisingly surreal surrender surrendered surrey surround surrounded surrounding surroundings surrounds
surve surveillance survey surveys surviv survival survive survived survives surviving survivor survivors susan suscept
sushi suspect suspected suspects suspend suspended suspense suspension suspicion suspicious sussex sustain
sustainability sustainable sustained sustaining sutherland sutton suzanne suzuki sven swag swallow swallowed swami
swamp swan swansea swanson swap swapped swapping swaps swarm swat swatch sway swear swearing sweat sweater sweating
sweats sweaty sweden swedish sweeney sweep sweeping sweeps sweet sweeter sweetheart sweetie sweetness sweets swell
swelling swept swift swim swimming swims swing swinging swings swipe swirl swiss switch switched switches switching
switzerland swollen swoop sword swords sworn sydney sylvia symbol symbolic symbolism symbols symmetric symmetry
sympathy symphony sympt symptom symptoms synagogue sync synchron syndicate syndrome synergy synopsis syntax synth
synthesis synthetic syracuse syria syrian syrians syrup system systematic systemic systems série table tables tablet
tabletop tablets taboo tabs tack tackle tackled tackles tackling taco tacoma tacos tactic tactical tactics tage tages
tagged tagging tags tail tailor tailored tails tainted taiwan taiwanese taka take takeaway takeaways taken takeoff
takeover takes taking tale talent talented talents tales tali taliban talk talked talkin talking talks tall taller
tallest tally tama tamara también també também tame tamil tammy tampa tandem tane tang tangible tangled tank tanker
tanks tanner tant tanto tanzania tape taped tapes tapped tapping taps tara tarde target targeted targeting targets
tariff tariffs tart task tasks tasmania taste tasted tastes tasting tasty tata tate tatto tattoo tattoos taught tavern
taxation taxes taxi taxis taxpayer taxpayers taylor teach teacher teachers teaches teaching teachings team teamed
teammate teammates teams teamwork tear tearing tears teas tease teased teaser teasing tech techn technical technically
technician technicians technique techniques techno technological technologies technology teddy teen teenage teenager
teenagers teens teeny teeth tegen tehran tele telecom telecommunications telegram telegraph telephone teles telescope
telev televis televised television tell telling tells tema temp temper temperature temperatures tempered tempest templ
template templates temple temples tempo tempor temporada temporal temporarily temporary temps tempt temptation tempted
tempting tenant tenants tend tendency tender tending tendon tends tener teng tennessee tennis tens tense tension
tensions tensor tent tentative tenth tents tenure tenía teresa teria term termin terminal terminals terminator
terminology terms terra terrace terrain terre terrestrial terrible terribly terrific terrified terrifying territor
territorial territories territory terror terrorism terrorist terrorists terry tesla tess test testament tested tester
testify testifying testim testimony testing testosterone tests texans texas text textbook textbooks texted textile
texting texts texture textured textures thai thailand thames than thank thanked thankful thankfully thanking thanks
thanksgiving thanos that thatcher thats theater theaters theatre theatrical thee theft their theirs them theme themed
themes themselves then theo theodore theological theology theorem theoret theoretical theories theory ther therap
therapeutic therapies therapist therapists therapy there thereby therefore theres theresa therm thermal thermometer
these thesis theta they thick thicker thickness thief thieves thigh thighs thin thing things think thinker thinkers
thinking thinks thinner third thirds thirst thirsty thirteen thirty this thom thomas thompson thomson thor thorn
thornton thorough thoroughly those thou though thought thoughtful thoughts thous thousand thousands thread threads
threat threaten threatened threatening threatens threats three threshold threw thrill thrilled thriller thrilling
thrive thriving thro throat throne thrones throttle through throughout throw throwing thrown throws thru thrust thug
thugs thumb thumbnail thumbs thunder thunderbolt thunderstorm thur thurs thursday thus thyroid tian tibet tibetan tick
ticket tickets ticking ticks tidal tide tides tidy tied tiempo tien tiene tier tiers ties tiff tiffany tiger tigers
tight tighten tighter tightly tile tiles till tillerson tilt timber timbers timberwolves time timed timeless timeline
timely timeout timer timers times timetable timing timothy tina tinder ting tinker tint tiny tion tipped tipping tips
tire tired tirelessly tires tiring tissue tissues titan titanic titanium titans title titled titles titre titus tive
toad toast toasted tobacco tobias toby toda todas today todd toddler toddlers todo todos toes tofu toget together
toggle toilet toilets token tokens tokyo told toledo toler tolerance tolerant tolerate tolkien toll toma tomas tomato
tomatoes tomb tome tommy tomorrow tone toner tones tong tongue tongues toni tonight tonnes tons tony took tool toolbox
toolkit tools tooth toothbrush toothpaste topic topical topics topped topping toppings tops torah torch tore tories
torn tornado toro toronto torpedo torque torrent torres tortilla torture tortured tory tosh toss tossed total totally
totals tote totem tots tottenham touch touchdown touchdowns touched touches touching touchscreen tough tougher
toughest toughness toujours tour toured touring tourism tourist tourists tournament tournaments tours tous tout toute
toutes toward towards towed towel towels tower towering towers town towns townsend township toxic toxicity toxin
toxins toyota toys trabaj trace traced traces tracing track tracked tracker tracking tracks tract traction tractor
tracy trad trade traded trademark trader traders trades trading tradition traditional traditionally traditions traff
traffic trafficking trafford traged tragedy tragic tragically trail trailer trailers trailing trails train trained
trainee trainees trainer trainers training trains trait traitor traits traject tram tramp tran trance tranquil trans
transaction transactions transc transcript transcription transfer transferred transferring transfers transform
transformation transformative transformed transformer transformers transforming transforms transgender transit
transition transitional transitioning transitions transl translate translated translates translating translation
translations translator translucent transm transmission transmit transmitted transmitter transparency transparent
transplant transport transportation transported transporter transporting trap trapped traps tras trash trauma
traumatic trav travail travel traveled traveler travelers traveling travelled traveller travellers travelling travels
travers traverse travis través tray trays tread treadmill treason treasure treasurer treasures treasury treat treated
treating treatment treatments treats treaty treble tree trees trek tremend tremendous trench trenches trend trending
trends trendy trent tres trevor trey trial trials triangle trib tribal tribe tribes tribunal tribune tribute trick
tricks tricky trident tried tries trigger triggered triggers trillion trilogy trim trimmed trinidad trinity trio trip
triple tripod tripoli trips triumph triumphant trivia trivial trois trojan troll trolling trolls troop trooper
troopers troops trop trope trophies trophy tropical tros trouble troubled troubles trough trousers trout trouve trove
troy truck trucks trudeau true truly truman trump trumpet trunk trust trusted trustee trustees trusting trusts
trustworthy truth truths tryin trying tryna tsch tsunami tube tuberculosis tubes tubing tuck tucked tucker tucson tues
tuesday tuition tulsa tumble tumblr tummy tumor tumors tuna tune tuned tunes tung tuning tunisia tunnel tunnels
turbine turbines turbo turbulent turf turing turk turkey turkish turks turmeric turmoil turn turnaround turnbull
turned turner turning turnout turnover turns turtle turtles tutor tutorial tutorials tutoring tutti twain tweak tweaks
tweet tweeted tweeting tweets twelve twenty twice twilight twin twins twist twisted twists twitch twitter tycoon tying
tyler type typed types typhoon typical typically typing typo tyranny tyre tyres tyson título uber ubisoft ubuntu ucla
uefa ufos uganda ugly uhhh ukip ukrain ukraine ukrainian ulster ultimate ultimately ultra ultrasound umbrella unable
unacceptable unanimous unanimously unanswered unarmed unas unavailable unaware unbeaten unbelievable unbelievably
unborn unboxing uncanny uncertain uncertainty unch unchanged uncharted uncle unclear uncles uncomfortable uncommon
unconditional unconscious unconstitutional unconventional uncover uncovered unde undead undecided undefeated under
underage undercover underdog underestimate undergo undergoing undergrad undergraduate underground underlying undermine
underneath underrated unders understand understanding understands understatement understood undert undertaking
underwater underway underwear underworld undisclosed undo undocumented undoubtedly unearthed unemployed unemployment
unesco uneven unexpected unexpectedly unfair unfinished unfit unfold unforgettable unfortunate unfortunately unhappy
unhcr unhealthy unicorn unidentified unidos unification unified uniform uniforms union unions uniqu unique unison unit
unite united units unity univ univers universal universe universities university unknown unlawful unleash unleashed
unless unlike unlikely unlimited unlock unlocked unlocking unlucky unmanned unmatched unnamed unnecessary unnoticed
unofficial unpaid unparalleled unpopular unpre unprecedented unpredictable unreal unrelated unrest unsafe unsc unseen
unsigned unsolved unstable unstoppable unsuccessful unsure unter unters until unto untold untouched unused unusual
unusually unveil unveiled unveiling unwanted upbeat upcoming update updated updates updating upfront upgrade upgraded
upgrades upgrading uphill uphold uplift upload uploaded uploading upon upper upright uprising upscale upset upside
upstairs upstream upton upward upwards uran uranium urban urge urged urgency urgent urgently urges urging urine
uruguay usability usable usaf usage usda used useful useless user username users uses usher using usps ussr usual
usually utah utilis utilities utility utiliz utilize utilized utilizing utmost uttar utter utterly vacancies vacancy
vacant vacation vacations vaccinated vaccination vaccine vaccines vacuum vader vague vain vais vale valencia valent
valentine valerie valiant valid validate validation valkyrie vall valle valley valleys valor valuable valuation value
valued values valve valves vamos vampire vampires vance vancouver vandalism vanderbilt vanessa vanguard vanilla
vanished vanishing vanity vans vantage vape vaping vapor vara vard variable variables variance variant variants
variation variations varied varies varieties variety various vary varying vascular vase vast vastly vatican vaughan
vaughn vault vector vectors vedere vega vegan vegas veget vegetable vegetables vegetarian vegetation veggies vehicle
vehicles veil vein veins veloc velocity velvet vending vendor vendors venez venezuela venezuelan vengeance venice
venom vent ventilation vents ventura venture ventures venue venues venus vera verb verbal verbally verbs verde verdi
verdict vere verein verge verification verified verify verizon vermont vern vernon veronica vers versa versatile
versatility versch verschied verse verses version versions versus vert vertex vertical vertices very vessel vessels
vest veter veteran veterans veterinary veto vets viable vibe vibes vibrant vibration vibrations vice vicious vick
victim victims victor victoria victorian victories victorious victory vida vide video videos viene vienna vier viet
vietnam vietnamese view viewed viewer viewers viewing viewpoint views vigil vigilant viii viking vikings viktor vile
vill villa village villagers villages villain villains ville vince vincent vind vine vinegar vines vino vintage vinyl
violate violated violating violation violations violence violent violently violet violin viper viral virgin virginia
virtual virtually virtue virtues virus viruses visa visas vish visibility visible vision visionary visions visit
visitation visited visiting visitor visitors visits vist vista visual visualization visualize visually visuals vita
vital vitality vitamin vitamins vive vivid vivo vlad vladimir vlog vmware vocabulary vocal vocals vocational vodka
voice voiced voiceover voices void voir volatile volatility volcanic volcano volcanoes volkswagen volley volleyball
volt volta voltage volume volumes volunt voluntary volunte volunteer volunteered volunteering volunteers volvo vomit
voor vortex vote voted voter voters votes voting voucher vouchers vous vows voyage voyager vuelta vulcan vulner
vulnerability vulnerable wack wade waffle wage wages wagner wagon waist wait waited waiter waiting waitress waits
waiver wake wakes waking wald wales walk walked walker walking walks wall wallace wallet wallets wallpaper walls wally
walmart walnut walsh walt walter walters walton wand wander wandered wandering wang wanna want wanted wanting wants
warcraft ward warden wardrobe wards ware warehouse waren warfare warhammer warlock warm warmed warmer warming warmth
warn warned warner warning warnings warns warp warped warrant warrants warranty warren warrior warriors wars warsaw
wart wartime warwick wary wash washed washer washes washing washington wasn wasser waste wasted wasteland wastewater
wasting watch watchdog watched watches watching water watercolor waterfall waterfront watering waterloo watermelon
waterproof waters watershed waterways watkins watson watt watts wave waved waves waving wayne ways weak weaker
weakness weaknesses wealth wealthy weapon weapons wear wearable wearing wears weary weather weave weaver weaving webb
webcam weber webinar webinars webpage webs website websites webster wedding weddings wedge wednesday weed weeds week
weekday weekend weekends weekly weeks weep weeping weer weet weigh weighed weighing weighs weight weighted weights
weil wein weiner weinstein weir weird weirdest weiss weiter weitere welch welcome welcomed welcomes welcoming weld
welding welfare well wellbeing wellington wellness wells welsh welt wembley wendy wenger went werden were weren
werewolf werk werner wesley west westbrook western westminster weston wetlands whale whales what whatever whats
whatsapp whatsoever wheat wheel wheelchair wheeler wheels when whenever where whereabouts whereas wherein wherever
whether whew which whichever while whilst whip whipped whipping whirlwind whisk whiskey whisky whisper whispering
whispers whistle whistleblower whit white whites whitman whitney whoa whoever whole wholes wholesale whom whoo whoops
whopping whore whose wichita wick wicked wide widely widening wider wides widespread widget widow width wieder
wielding wife wifi wiggins wiggle wiki wikileaks wikipedia wild wildcats wilde wilderness wildfire wildfires wildlife
wildly wiley wilhelm wilkinson will william williams williamson willie willing willingness willis willow wills willy
wilmington wilson wilt winchester wind winding window windows winds windshield windsor windy wine wines wing winged
winger wings wink winn winner winners winning winnipeg wins winston winter winters wipe wiped wipes wire wired
wireless wires wiring wisconsin wisdom wise wisely wiser wish wished wishes wishing witch witchcraft witcher witches
with withd withdraw withdrawal withdrawn within without withstand witness witnessed witnesses witnessing witt witty
wives wizard wizards woah woes woke wolf wolfe wolfgang wolverine wolves woman womb women wonder wondered wonderful
wonderfully wondering wonderland wonders wong wont wood wooden woodland woods woodward woody wool worcester word
worden wordpress words wordt wore work worked worker workers workflow workforce working workout workouts workplace
workplaces works workshop workshops workspace world worldly worlds worldwide worm worms worn worried worries worry
worrying worse worship worst wort worth worthless worthwhile worthy would wouldn wound wounded wounds woven wrap
wrapped wrapper wrapping wraps wrath wreck wrecked wrench wrest wrestle wrestlemania wrestler wrestlers wrestling
wright wrinkles wrist write writer writers writes writing writings written wrong wrongly wrote wrought wurde wurden
wwii wyatt wynne wyoming während xander xavier xbox xian xiao xiaomi xiii xing xperia yacht yahoo yale yamaha yang
yani yankee yankees yard yards yarn yates yawn yeah year yearly years yeast yell yelled yelling yellow yellowstone
yelp yemen yemeni yeon yesterday yield yields ying yoda yoga yogurt yong yoon york yorker yorkers yorkshire yosemite
yoshi young younger youngest youngster youngsters your yours yourself yourselves youth youthful youths youtube
youtuber youtubers yuan yummy yuri zach zack zealand zebra zeit zelda zero zest zeus zhang zhen zhou ziel zika
zimbabwe zimmer zimmerman zinc zion zionist zipper zombie zombies zona zone zones zoning zoom zucchini zuckerberg
zurich zurück zusammen zwischen également época étaient était états
""".split()
)
