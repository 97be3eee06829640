"""The core study, which builds two warehouse tables and uses them to answer five questions.

1. Do wages grow in every industry, or do they fall in some?
2. How much milk and bread does the mean wage buy in the first and last comparable year?
3. Which food has the slowest price growth?
4. Did food price growth exceed wage growth by more than ten percentage points in any year?
5. Is GDP growth reflected in wages or prices, in the same year or the next?
"""
