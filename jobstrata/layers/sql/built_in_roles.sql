-- The default role families and the title substrings that mark each.
SELECT role, unnest(patterns) AS pattern
FROM (VALUES
    ('Backend Engineer', ['backend engineer', 'back-end engineer', 'backend developer', 'backend software engineer']),
    ('Frontend Engineer', ['frontend engineer', 'front-end engineer', 'frontend developer', 'ui engineer']),
    ('Full Stack Engineer', ['full stack', 'fullstack', 'full-stack engineer']),
    ('Data Engineer', ['data engineer', 'etl engineer', 'analytics engineer']),
    ('Data Scientist', ['data scientist', 'machine learning scientist']),
    ('Machine Learning Engineer', ['machine learning engineer', 'ml engineer', 'ai engineer']),
    ('DevOps Engineer', ['devops', 'site reliability', 'sre', 'platform engineer', 'infrastructure engineer']),
    ('Mobile Engineer', ['mobile engineer', 'ios engineer', 'android engineer', 'mobile developer'])
) AS roles (role, patterns)
