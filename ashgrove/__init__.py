"""ashgrove: Spark jobs over the yearly lists of treated ash trees.

The city delivers each year's list of public ash trees treated against a
wood-boring beetle as CSV files. This library loads those files into yearly
records and answers the questions asked of the lists (how many trees, how
many in parks, which parks, how many per park, the busiest parks, the parks
two years share), one year at a time or for every year at once, as Spark
DataFrame plans that run unchanged on a laptop or a large cluster.

Subpackages:

- ``functions``: column expressions (CSV dialect, missing-value markers, text lines);
- ``operators``: reusable DataFrame operators (filters, counts, ranking, chunked scans);
- ``sources``: table readers and the CSV record parser;
- ``plans``: the queries, one function per question;
- ``streaming``: counts kept current while records arrive.
"""

__version__ = "0.1.0"
