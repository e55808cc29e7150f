"""Labelled lines from which personal data is learned. All people, addresses and numbers are made up.

A span is written as ``[kind:text]``. Only the look of a word and its neighbours count, not its digits.
"""

EXAMPLES = """
write to [email:anna.lee@example.com] today
contact [email:j_smith99@mail.example.org], or come by
his address is [email:kim+news@example.net].
send the file to [email:support@shop] please
[email:info@example.co.uk] or [email:sales@example.co.uk]
two boxes, [email:a1@example.com] [email:b2@example.com], answer
schreib an [email:max.muster@example.de] bis 12 Uhr
call [phone:+1 (555) 010-4477] after five
phone [phone:(555) 010-9921] or [phone:(555) 010-9922]
my number is [phone:555-010-3344], ask for Tom
tel [phone:+49 30 5550 1234] in Berlin
tel. [phone:030 5550 1299], room 12
appelez le [phone:+33 1 55 50 12 34] demain
llama al [phone:+34 555 010 223] por la tarde
fax [phone:+1 555 010 8876] and phone [phone:+1 555 010 8877]
reach us at [phone:555.010.7788] at any time
the line [phone:+15550104455] is busy
[phone:+1 (555) 010-1122] [ip:203.0.113.77] was seen
from [phone:+1 (555) 010-1177] [ip:198.51.100.7] again
[ip:192.0.2.14] [phone:+1 (555) 010-3131] in the log
[phone:+1 (555) 010-6611] [phone:+1 (555) 010-6612] both ring
the server [ip:192.0.2.45] did not answer
login from [ip:198.51.100.23] at 10:45
[ip:203.0.113.5] and [ip:203.0.113.6] were blocked
ping [ip:10.0.0.12] twice
hosts [ip:10.0.0.1] [ip:10.0.0.2] are up
der Rechner [ip:192.0.2.200] ist aus
card [card:4000123412341234] was charged
paid with [card:4000 1234 1234 1234] on 3 May
pay by card [card:4000-1234-1234-1234] only
the numbers [card:4000123412341234] [card:5100123412341234] were found
la carte [card:5100123412341234] est perdue
[card:5100 1234 1234 1234] expires 04/27
the and [card:4000123412341234] of them
[card:4000123412341234] [phone:+1 (555) 010-4141] of her
[phone:+1 (555) 010-5151] [card:4000123412341234] of him
[card:4000123412341234] [ip:192.0.2.99] of it
[ip:192.0.2.98] [card:5100123412341234] of that
[email:lea@example.com] [card:5100123412341234] of this
[email:leo@example.com] [phone:+1 (555) 010-6161] of these
amex [card:340012341234123] declined
in 1999 and 2004 we met
the year 2024 was warm
pages 12 to 48 of 300
it costs 19.99 or 1,250.00 dollars
version 2.4.1 of the tool
release 10.15.7 is out
on 2024-05-17 at 18:30:00
on 17.05.2024 or 05/17/2024
between 1990-1995 and 2001-2005
scores of 3-2 and 10-7
order 100234 has 3 parts
invoice 2024-000123 is due
article 48 and section 7.2
room 101, floor 3, door 12
about 3.14159 or 2.71828
1 2 3 4 5 6 7 8 9 10
12 34 56 78
100 200 300 400 500
token = "9f8e7d6c5b4a39281706f5e4d3c2b1a098765432"
key "a1b2c3d4e5f60718293a4b5c6d7e8f9001122334" was found
commit 3f2a9b1c7d and 88e1f0a2b4
id 550e8400-e29b-41d4-a716-446655440000 is new
model X200 and B-52
covid19 and web2 and 3D
at 50% or 75% of 12kg
isbn 978-3-16-148410-0 in the list
add @home and @work to it
population 1,402,112,000 in 2020
timestamp 1715930000 and 1715930123456
"""
