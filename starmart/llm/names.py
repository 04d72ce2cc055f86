"""People's names in text: lists of given names and surnames, titles, and what stands around a name."""

from __future__ import annotations

from collections.abc import Iterable

# Given names by gender and script; a name is replaced by another of its own list.
GIVEN_NAMES = {
    ("female", "Latin"): """
        Abigail Adriana Agnes Aicha Aisha Alejandra Alexandra Alice Alicia Alina Amanda Amelia Amélie Amina Amy Ana Andrea Angela Angelika
        Anita Anja Anna Anne Annette Antonia Ariana Ashley Astrid Aurélie Ayesha Barbara Beatrice Beatriz Birgit Brenda Brigitte Camila
        Camille Carla Carmen Carol Caroline Catherine Cécile Céline Chantal Charlotte Chiara Chloé Christina Christine Claire Clara Claudia
        Concepción Cristina Cynthia Daniela Deborah Deepika Denise Diana Dolores Donna Dorothy Eleanor Elena Elisabeth Élise Elizabeth Elke
        Ella Ellen Élodie Emily Emma Emilia Erika Esther Eva Evelyn Fatima Fatma Fiona Franziska Françoise Frieda Gabriela Geneviève Gisela
        Giulia Gloria Guadalupe Hanna Hannah Heather Heike Helen Helena Hélène Helga Ines Inés Ingrid Irene Isabel Isabella Isabelle Jacqueline
        Jana Jane Janet Jennifer Jessica Joan Johanna Josefina Joyce Juana Judith Julia Julie Karen Karin Katarzyna Katharina Katherine Kathleen
        Katja Kelly Khadija Kimberly Lakshmi Lara Latifa Laura Lauren Lea Léa Leila Lena Leonie Leticia Lieselotte Linda Lisa Lorena Louise Lucia Lucía
        Lucie Magdalena Malgorzata Manon Manuela Margaret Margarita María Maria Mariana Marie Marina Marion Marta Martha Martina Mary Mathilde
        Megan Melanie Melissa Mercedes Mia Michelle Miriam Monica Mónica Monika Monique Nadia Nadine Nancy Natalia Nathalie Nicole Nina Noor
        Nora Olga Olivia Pamela Patricia Paula Petra Pilar Priya Rachel Raquel Rebecca Renate Rocío Rosa Ruth Sabine Sabrina Samantha Samira
        Sandra Sara Sarah Shirley Silvia Simone Sofia Sofía Sonia Sophia Sophie Stefanie Stéphanie Stephanie Susan Susana Susanne Svetlana
        Sylvie Teresa Theresa Ursula Ute Valentina Valérie Vanessa Vera Verónica Véronique Victoria Virginia Virginie Xiaoling Yasmin Yolanda
        Yuki Yvonne Zainab Zoé""".split(),
    ("male", "Latin"): """
        Aaron Abdul Abdullah Adam Adrian Adrián Ahmad Ahmed Alain Alan Albert Alberto Alejandro Alessandro Alexander Alexandre Alfonso Alfred
        Ali Amir Amit Anders Andreas Andrés Andrew Andrzej Ángel Anthony Antoine Antonio Arjun Arnaud Arthur Arturo Axel Benjamin Benoît
        Bernard Bernd Björn Brandon Brian Bruno Carl Carlos César Charles Christian Christoph Christophe Christopher Claude Daniel Dariusz David
        Dennis Didier Diego Dieter Dietmar Dirk Dmitri Donald Douglas Edgar Eduardo Edward Emmanuel Enrique Eric Éric Erik Ernesto Ernst Esteban Étienne
        Eugene Fabian Felipe Felix Fernando Florian François Francesco Francisco Franz Frédéric Friedrich Gabriel Gary George Georg Georges
        Gérard Gerald Gerhard Gilles Giovanni Giuseppe Gonzalo Grégory Gregory Guillaume Guillermo Günter Gustavo Hamid Hans Harald Harold Hassan
        Heinrich Heinz Helmut Henri Henrik Henry Hiroshi Hugo Hussein Ibrahim Ignacio Igor Ismail Ivan Jack Jacob Jacques Jaime Jakob James
        Jan Jason Javier Jeffrey Jens Jeremy Jérôme Jerry Jesús Joachim Joaquín Joe Joel Johann Johannes John Jonas Jonathan Jorge José Joseph Joshua
        Juan Julien Jürgen Justin Kai Karim Karl Keith Kenneth Kenji Kevin Khalid Klaus Konrad Krzysztof Kurt Larry Lars Laurent Lawrence
        Leonard Leonardo Louis Luca Lucas Luigi Luis Lukas Manfred Manuel Marcel Marco Marcos Marek Mario Markus Martin Mateo Mathieu Matthew
        Matthias Maurice Maximilian Mehmet Michael Michel Miguel Mohamed Mohammad Mohammed Moritz Muhammad Mustafa Nathan Nicholas Nicolas Nicolás
        Niklas Norbert Olaf Oliver Olivier Omar Oscar Óscar Otto Pablo Pascal Patrick Paul Paulo Pavel Pedro Peter Philip Philipp Philippe Pierre
        Piotr Rafael Rahul Raj Rajesh Ralf Ralph Ramón Raúl Raymond Rainer René Ricardo Richard Robert Roberto Rodrigo Roger Roland Rolf Ronald
        Rubén Rudolf Ryan Salvador Samuel Sanjay Santiago Scott Sean Sebastian Sébastien Sergio Simon Stefan Stéphane Stephen Steven Sven Tariq
        Thierry Thomas Thorsten Timothy Tobias Tomás Tyler Ulrich Uwe Victor Vicente Vincent Vladimir Volker Walter Werner Wilhelm William
        Wolfgang Xavier Yann Yusuf Yves Zbigniew""".split(),
    ("female", "Cyrillic"): """
        Александра Алина Алла Анастасия Анна Валентина Вера Виктория Галина Дарья Екатерина Елена Ирина Ксения Лариса Людмила Марина Мария
        Наталья Нина Оксана Ольга Полина Светлана София Татьяна Юлия""".split(),
    ("male", "Cyrillic"): """
        Александр Алексей Анатолий Андрей Антон Артём Борис Василий Виктор Владимир Дмитрий Евгений Иван Игорь Константин Максим Михаил Николай
        Олег Павел Пётр Роман Сергей Юрий""".split(),
}
# Frequent surnames that are no everyday words, so that they count without a given name or title.
SURNAMES = """
    Ahmed Álvarez Anderson Andersson Bauer Becker Bernard Bertrand Castillo Chaudhary Chen Clark Davies Davis Delgado Díaz Domínguez Dubois Dupont Durand
    Evans Fernández Fernandez Fischer Fournier García Garcia Gómez Gomez González Gonzalez Gupta Gutiérrez Harris Hernández Hernandez Hoffmann
    Hughes Hussain Ivanov Jackson Jiménez Johnson Jones Kaufmann Khan Kowalski Kumar Lefebvre Lewis López Lopez Martínez Martinez Mendoza Meyer Miller
    Mitchell Mohamed Moore Moreau Müller Muñoz Murphy Nakamura Navarro Nguyen Novak Nowak Ortiz Patel Pérez Perez Petrov Phillips Ramírez Ramirez
    Ramos Richter Roberts Robinson Rodríguez Rodriguez Rossi Rousseau Ruiz Sánchez Sanchez Schmidt Schneider Schröder Schulz Schwarz Sharma
    Simmons Singh Smirnov Smith Suzuki Takahashi Tanaka Taylor Thompson Torres Tremblay Turner Vásquez Vázquez Wagner Walker Wang Watson Weber
    Williams Wilson Yamamoto Zhang Zimmermann Иванов Иванова Кузнецов Кузнецова Петров Петрова Попов Попова Смирнов Смирнова""".split()
TITLES = """
    Mr Mrs Ms Mx Miss Dr Prof Professor Doctor Sir Madam Mister Rev Capt Sgt Lt Senator Judge Herr Herrn Frau Fräulein Doktor Professorin
    Monsieur Madame Mademoiselle Mme Mlle Docteur Maître Señor Señora Señorita Sr Sra Srta Don Doña Dra Doctora Profesor Profesora
    господин госпожа Господин Госпожа""".split()
PARTICLES = "von van der den de del della di da dos du la las le los zu zum zur ter ten bin ibn ben al el y e i und".split()
# Words with a capital that are no names: in sentences written in capitals or at their start, and before a letter that numbers something.
OTHERS = """
    A About After All Also Although An And Are As At Because Before Being But By Can Could Did Do Does For From Had Has Have He Her Here His How I If
    In Into Is It Its May More My No Not Now Of On Or Our Over Said Says She Should So Some Than That The Their Then There These They This Those To Under
    Until Was We Were What When Where Which While Who Why Will With Would You Your
    Aber Als Am An Auch Auf Aus Bei Das Dass Dem Den Der Des Die Doch Ein Eine Einen Einer Er Es Für Hat Hatte Ich Ihr Im Ist Kann Mit Nach Nicht Noch
    Nur Oder Sie Sind So Über Um Und Vom Von Vor War Was Wenn Wer Wie Wir Wird Wo Zu Zum Zur
    À Au Aux Avec Ce Ces Cette Dans Des Donc Du Elle En Est Et Était Il Ils Je La Le Les Leur Lui Mais Ne Nous On Ou Où Par Pas Plus Pour Puis Quand Que
    Qui Sa Sans Se Ses Si Son Sont Sur Un Une Vous Al Como Con Cuando De Del Desde El Ella En Entre Era Eran Es Ese Esta Está Este Ha Hay La Las Lo Los
    Más Muy No Nos Para Pero Por Porque Que Se Según Ser Si Sin Son Su Sus También Tiene Una Uno Y Ya II III IV VI VII VIII IX XI XII XIII XIV XV XVI
    Anhang Annex Annexe Anexo Appendix Block Case Chapter Class Column Exhibit Figure Form Grade Group Gruppe Groupe Grupo Hepatitis Item Klasse Level
    Line Model Note Option Page Part Phase Plan Point Question Room Schedule Section Serie Series Step Table Team Teil Type Typ Tipo Unit Version Vitamin
    Vitamina Vitamine Zone""".split()


def one_of(words: Iterable[str]) -> str:
    """A pattern for whole words of a list, also in capitals, which looks at first letters first."""
    ends: dict[str, list[str]] = {}
    for word in sorted({form for word in words for form in (word, word.upper())}, reverse=True):
        ends.setdefault(word[0], []).append(word[1:])
    return "(?:" + "|".join(f"{first}(?:{'|'.join(rest)})" for first, rest in ends.items()) + r")(?![\p{L}\p{M}])"


_given, _surname, _title = one_of(name for names in GIVEN_NAMES.values() for name in names), one_of(SURNAMES), one_of(TITLES)
_particle = one_of({form for word in PARTICLES for form in (word, word.capitalize())})
_no_name = one_of({*OTHERS, *TITLES, *map(str.capitalize, PARTICLES)})
# A word of a name: Smith, SMITH, O'Brien, McDonald, Meyer-Schulz.
WORD = rf"(?<![\p{{L}}\p{{M}}])(?!{_no_name})\p{{Lu}}(?:['’]\p{{Lu}})?[\p{{L}}\p{{M}}]++(?:-\p{{Lu}}[\p{{L}}\p{{M}}]++)*+"
_initials = r"(?:\p{Lu}\.[ -]?){1,4}+"
_between = rf"(?:{_initials}|\p{{Lu}} |{_given}[ -]|\p{{Lu}}\p{{L}}+(?:вич|вна) |{_particle} )*"
_abbreviated = r"(?!(?:U\. ?[KNS]|E\. ?U|D\. ?C|N\. ?Y|L\. ?A|P\. ?[OS]|B\. ?C|A\. ?D)\.)"
# People as the text first tells them.  The cheap look ahead passes most words with a capital.
PERSON = (rf"(?=\p{{Lu}}|госп)(?<![\p{{L}}\p{{M}}])(?:(?=[\p{{L}}\p{{M}}'’-]++\.? ?[\p{{Lu}}\p{{Ll}}])(?:"
          rf"(?:{_title}\.? ?)+{_between}{WORD}"                                     # Dr Keller
          rf"|{_given}[ -]{_between}{WORD}"                                          # John Q. Public
          rf"|{WORD} {_initials}{WORD}"                                              # Oyelaran Q. Public
          rf"|(?<=[\p{{Ll}},] ){WORD} {_surname})"                                   # met Oyelaran Johnson
          rf"|{_abbreviated}(?:\p{{Lu}}\.[ -]?){{2,4}}+{WORD}"                       # J. R. Public
          rf"|(?<=(?<!\p{{L}})(?:by|and|with|von|und|mit|par|et|avec|por|y|con) )\p{{Lu}}\. ?{WORD}"  # by J. Public
          rf"|{_surname})")
# A surname that is an everyday word too (Mr So) counts only where a title says so.
TITLED = (rf"(?=\p{{Lu}})(?<=(?<!\p{{L}})(?:{'|'.join([*TITLES, *map(str.upper, TITLES)])})\.? )"
          rf"(?!(?:{_title}\.?|{_particle}) ?\p{{Lu}})\p{{Lu}}[\p{{L}}\p{{M}}]++")
