-- uses: compared_people
WITH RECURSIVE held AS (
    SELECT {'side': side, 'id': member_id} AS member,
           unnest([['mrn', nullif(regexp_replace(mrn, '[- ]', '', 'g'), '')],
                   ['ssn', nullif(regexp_replace(ssn, '[- ]', '', 'g'), '')],
                   ['person', person_id::VARCHAR],
                   [date_of_birth::VARCHAR, first_name, last_name]]) AS identifier
    FROM compared_people
), usable AS (
    SELECT * FROM held WHERE list_count(identifier) = len(identifier)
    QUALIFY count(*) OVER (PARTITION BY identifier) <= 20
), links AS (
    SELECT DISTINCT a.member AS near, b.member AS far FROM usable a JOIN usable b USING (identifier)
), reach (member, other) AS (
    SELECT member, member FROM held
    UNION
    SELECT member, far FROM reach JOIN links ON near = other
)
SELECT member.side AS side, member.id AS member_id, min(other).side AS master_side, min(other).id AS master_id,
       count(*) AS cluster_size
FROM reach
GROUP BY member
