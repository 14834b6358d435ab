"""Tree ensembles that MLlib lacks or can't scale to: second-order boosting, AdaBoost and deep forests.

All of them train on *cells*: Spark discretises every feature into quantile bins and counts the rows per combination
of bins and label. Trees grow one level per pass, using histograms of those cells.
"""
