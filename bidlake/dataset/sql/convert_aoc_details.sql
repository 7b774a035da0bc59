FROM converted_aoc_details
