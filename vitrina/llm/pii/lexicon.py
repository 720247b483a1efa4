"""Common names and words used to generate synthetic training sentences."""

# Frequent given names in English, Spanish, French, German and some other languages.
GIVEN_NAMES = """
    Adam Ahmed Aisha Alan Albert Alejandro Alex Alice Amanda Amy Ana Andrea Andreas Andrew Angela
    Anna Anne Anthony Antonio Barbara Ben Brian Camille Carlos Carmen Carol Catherine Charles
    Charlotte Chris Christine Claire Daniel David Diana Diego Dmitri Edward Elena Elizabeth Emily
    Emma Eric Fatima Francisco François Frank George Giulia Hannah Hans Harry Helen Henry Hiroshi
    Ingrid Isabel Ivan Jack Jacques James Jan Jane Javier Jean Jennifer Jessica John Jorge José
    Joseph Juan Julia Jürgen Karen Karl Kate Kevin Klaus Laura Linda Lisa Louis Lucas Lucía Lucy
    Luis Manuel Marco Margaret Maria María Marie Martin Mary Matthew Michael Michelle Miguel
    Mohammed Monika Nancy Nicolas Olga Oliver Olivia Omar Pablo Patricia Patrick Paul Pedro Peter
    Pierre Priya Rachel Raj Rebecca Richard Robert Sam Sandra Sara Sarah Simon Sofia Sophie Stefan
    Stephen Steven Susan Thomas Tom Ursula Victor Wei William Wolfgang Yuki
""".split()

# Frequent surnames in the same languages.
SURNAMES = """
    Ali Anderson Baker Becker Bernard Brown Chen Clark Davis Dubois Dupont Evans Fernández Fischer
    García González Harris Jackson Johnson Jones Khan Kim Kumar Lee Lewis López Martínez Meyer
    Miller Moore Moreau Müller Nguyen Patel Pérez Robinson Rodríguez Rossi Sánchez Schmidt Schneider
    Silva Singh Smith Tanaka Taylor Thompson Wagner Walker Wang Weber Williams Wilson Wright
""".split()

# Capitalised words that name places, times, products, institutions and documents.
OTHER_NAMES = """
    Access Africa Agreement America American Android Angeles Apache Apple April Association Author
    Bank Berlin British California Center Chapter Chrome Church City Cloud Club College Commons
    Company Conference Corporation Council Court Creative Cup Data Department Docker East Edition
    England English Europe European Excel Explorer Figure Football Foundation France Free French
    Friday General German Google Great Group Guide Hospital Hotel House Institute International
    Internet Island January Java Journal Kingdom Lake League Library License Linux London Los Madrid
    Manager March Microsoft Monday Museum National Network New News North Office Open Paris Park
    Party Policy Press Privacy Project Public Python Research Reserved Rights River Royal School
    Science Section Server Service Society Software Source South Spain States Studio Sunday System
    Table Team Terms Times Union United University Version Visual War Web West Windows Word World
    York
""".split()

# English, German, Spanish and French stop words.
STOP_WORDS = """
    a about after all also an and any are as at be been before but by can could do for from had has
    have he her here his how I if in into is it its may me more my new no not now of on one only or
    our out over please she should so some than that the their them then there these they this to
    under up us was we were what when which who will with would you your
    auf das dem den der des die ein eine es für ich im ist mit nicht sich sie und von war zu
    al con de del el en la las lo los para por que se su un una y
    au avec ce dans du elle est et il je le les ou par pas pour qui sur une
""".split()

# Common English words, including context words that often precede PII.
COMMON_WORDS = """
    account address answer ask asked book build call called card change city client code contact
    copy day dear email error example file find first form found free function game give good help
    home house install item key know last letter line list lives look made make meet message method
    met model month morning name named need next night note number object office old open order page
    part password people phone place point price program read report result return ring road room
    run said says secret see send sent set show side sign small start street string system table
    take tell test text thanks time today token told try type use used user value visit way week
    work write written wrote year yesterday
""".split()
