"""End-to-end analyses, each a function from input DataFrames to a result DataFrame.

``recommend``  chart recommendations per rating band and their exports
``catalogue``  the chart catalogue, its display fields and search hints
``ratings``    rating histograms, play totals and play count against rating
``regions``    where players play most and where they started
``quality``    score and play-history rows the other jobs cannot use
``model``      a learned pass probability for ranking recommendations
"""
