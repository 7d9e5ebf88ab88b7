-- Each distinct offer with the first way that finds a student: PRN and name, name and company, name, PRN.
WITH lines AS (
    SELECT prn, name, company_name FROM dac_records UNION ALL SELECT prn, name, company_name FROM dbda_records
),
known AS (
    SELECT DISTINCT trim(prn, ' ') AS student,
           nullif(trim(regexp_replace(lower(name), '\s+', ' ', 'g'), ' '), '') AS n,
           nullif(trim(regexp_replace(lower(company_name), '\s+', ' ', 'g'), ' '), '') AS c
    FROM lines WHERE regexp_full_match(trim(prn, ' '), '[0-9]{12}')
),
pairs AS (
    SELECT DISTINCT a.student, a.n, b.c FROM known a JOIN known b USING (student)
),
offers AS (
    SELECT DISTINCT *, regexp_replace(trim(PRN, ' '), '\.0$', '') AS p,
           nullif(trim(regexp_replace(lower(Name), '\s+', ' ', 'g'), ' '), '') AS n,
           nullif(trim(regexp_replace(lower(Company_Name), '\s+', ' ', 'g'), ' '), '') AS c
    FROM package_offers
),
found AS (
    SELECT o.*, 1 AS way, k.student FROM offers o JOIN known k ON k.student = o.p AND k.n = o.n
    UNION ALL SELECT o.*, 2, k.student FROM offers o JOIN pairs k ON k.n = o.n AND k.c = o.c
    UNION ALL SELECT o.*, 3, k.student FROM offers o JOIN known k ON k.n = o.n
    UNION ALL SELECT o.*, 4, k.student FROM offers o JOIN known k ON k.student = o.p
    UNION ALL SELECT o.*, 5, NULL FROM offers o
),
counted AS (
    SELECT PRN, Name, Company_Name, Package, way, count(DISTINCT student) AS students, min(student) AS student
    FROM found GROUP BY ALL
)
SELECT PRN, Name, Company_Name, Package,
       ['prn_name', 'name_company', 'name', 'prn', 'none'][way] AS matched_by, students,
       CASE WHEN students = 1 THEN student END AS student_prn
FROM counted
QUALIFY row_number() OVER (PARTITION BY PRN, Name, Company_Name, Package ORDER BY way) = 1
