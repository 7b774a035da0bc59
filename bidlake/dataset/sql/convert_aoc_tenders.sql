FROM converted_aoc_tenders
