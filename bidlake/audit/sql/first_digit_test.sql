WITH buyers AS (
    SELECT buyer, count(*) AS awards, list(printf('%.0f', floor(value))[1]::INT) AS digits
    FROM awards WHERE buyer IS NOT NULL AND value >= 1 GROUP BY buyer
),
counted AS (
    SELECT buyer, awards, [len([x FOR x IN digits IF x = d]) FOR d IN range(1, 10)] AS digit_counts,
           [awards * log10(1 + 1 / d) FOR d IN range(1, 10)] AS expected
    FROM buyers
)
SELECT buyer, awards, digit_counts,
       list_sum([(digit_counts[d] - expected[d]) ** 2 / expected[d] FOR d IN range(1, 10)])
           AS chi_square,
       list_position(digit_counts, list_max(digit_counts)) AS top_digit
FROM counted
