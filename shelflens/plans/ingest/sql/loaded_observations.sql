-- The observations that a load accepts.
-- uses: observation_outcomes
SELECT * EXCLUDE (scores, outcome) FROM observation_outcomes WHERE outcome = 'loaded'
